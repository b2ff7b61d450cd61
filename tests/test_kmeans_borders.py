"""Tests for detecting the boundary points that k-means must rescan as its centres move."""

import numpy as np
from bidyard.ml.kernels import moments, boundary_point_mask
from tests import brute_force


def test_boundary_mask_uses_per_centre_drift_bounds():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4000, 3))
    centres = rng.normal(size=(12, 3))
    max_drift = rng.exponential(0.05, 12)
    distances = brute_force.pairwise_distances(points, centres)
    is_candidate = distances - max_drift <= (distances + max_drift).min(
        axis=1, keepdims=True
    )
    assert (
        boundary_point_mask([centres], [max_drift], moments(points))
        == (is_candidate.sum(axis=1) > 1)
    ).all()
