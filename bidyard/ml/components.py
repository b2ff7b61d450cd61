"""Principal component analysis (PCA) for visualising listings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from bidyard.functions.formulas import with_expressions, linear, literal
from bidyard.ml.points import PointSet


def with_principal_components(points: PointSet, num_components: int = 2) -> DataFrame:
    """Add ``pc1``, ``pc2``, ... and the explained variance ratio of each component.

    The points are zero-centred, so summing their outer products gives the covariance in one pass. Each
    component's sign is fixed so that its largest loading is positive, which keeps plots comparable between runs.
    """
    points.require_points()
    num_features = len(points.features)
    scatter_matrix = (
        points.blocks()
        .total(lambda block: block.T @ block)
        .reshape(num_features, num_features)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix)
    variance_ratios = eigenvalues.clip(min=0) / (eigenvalues.sum() or 1.0)
    projection_exprs, variance_exprs = {}, {}
    for i in range(1, num_components + 1):
        component = eigenvectors[:, -i]
        component = component * np.sign(component[np.abs(component).round(12).argmax()])
        projection_exprs[f"pc{i}"] = linear(points.coordinates, component)
        variance_exprs[f"explained_{i}"] = literal(variance_ratios[-i])
    return with_expressions(points.rows, **projection_exprs, **variance_exprs)
