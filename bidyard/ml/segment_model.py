"""A scaler and segment centres, saved together as a table with one row per feature."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from bidyard.errors import MissingInputError, ModelError
from bidyard.functions.formulas import with_expressions, position_of, squared_distance
from bidyard.functions.segments import SEGMENT_DEFINITIONS, segment_name
from bidyard.plans.feature_catalog import SEGMENT_FEATURES
from bidyard.plans.matrices import FeatureSet, Scaler
from bidyard.runtime import create_local_dataframe
from bidyard.sources.tables import publish, read_table, require_columns

_MODEL_DESCRIPTION = "the saved segment model"


@dataclass(frozen=True)
class SegmentModel:
    """A segmentation model whose standardised ``centres`` have one row per segment and one column per ``scaler`` feature."""

    scaler: Scaler
    centres: np.ndarray

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str] = SEGMENT_FEATURES
    ) -> SegmentModel:
        """Load a saved model, restricted to ``features``. Features missing from the table are ignored."""
        model_df = read_table(spark, path, _MODEL_DESCRIPTION)
        require_columns(
            model_df,
            ["feature", "scaler_mean", "scaler_scale", "centre_0"],
            _MODEL_DESCRIPTION,
        )
        rows = (
            model_df.filter(col("feature").isin(*features))
            .limit(len(features) + 1)
            .collect()
        )
        if not rows and model_df.isEmpty():
            raise MissingInputError(
                f"There are no rows in {_MODEL_DESCRIPTION} at {path}."
            )
        rows_by_feature = {
            row.feature: row
            for row in sorted(rows, key=lambda row: features.index(row.feature))
        }
        if len(rows_by_feature) < len(rows):
            raise ModelError(
                f"A feature has more than one row in {_MODEL_DESCRIPTION} at {path}."
            )
        scaler = Scaler(
            {name: row.scaler_mean for name, row in rows_by_feature.items()},
            {name: row.scaler_scale or 1.0 for name, row in rows_by_feature.items()},
        )
        num_segments = sum(name.startswith("centre_") for name in model_df.columns)
        return cls(
            scaler,
            np.array(
                [
                    [row[f"centre_{k}"] for row in rows_by_feature.values()]
                    for k in range(num_segments)
                ]
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model in the format that ``load`` reads."""
        centre_fields = ", ".join(
            f"centre_{k} double" for k in range(len(self.centres))
        )
        rows = [
            (name, self.scaler.means[name], self.scaler.scales[name], *coordinates)
            for name, coordinates in zip(
                self.features, self.centres.T.tolist(), strict=True
            )
        ]
        schema = (
            f"feature string, scaler_mean double, scaler_scale double, {centre_fields}"
        )
        publish(create_local_dataframe(spark, rows, schema).coalesce(1), path)

    @property
    def features(self) -> tuple[str, ...]:
        """The model's feature names, in coordinate order."""
        return tuple(self.scaler.means)

    def centres_over(self, features: Sequence[str]) -> np.ndarray:
        """Return the centres with columns aligned to ``features``, using 0 for features missing from the model."""
        columns = dict(zip(self.features, self.centres.T, strict=True))
        return np.column_stack(
            [columns.get(name, np.zeros(len(self.centres))) for name in features]
        )

    def assign(self, listings: FeatureSet) -> DataFrame:
        """Add the nearest segment's index and name, and the ``distance`` to it, without a shuffle."""
        imputed_exprs = listings.filled()
        z_score_exprs = {
            f"_z_{name}": self.scaler.standardised(name, imputed_exprs[name])
            for name in self.features
        }
        sq_distance_exprs = {
            f"_d{k}": squared_distance(list(z_score_exprs), centre)
            for k, centre in enumerate(self.centres)
        }
        min_sq_distance = f"least({', '.join(sq_distance_exprs)}, double('inf'))"
        distances_df = with_expressions(
            with_expressions(listings.rows, **z_score_exprs), **sq_distance_exprs
        )
        nearest_expr = f"struct({position_of(min_sq_distance, list(sq_distance_exprs))} AS segment_kmeans, sqrt({min_sq_distance}) AS distance)"
        # The generator blocks predicate pushdown on the segment. If pushed below these expressions, filters make
        # Catalyst infer a constraint for every subset of the features, and query planning never finishes.
        assigned_df = distances_df.select(
            *listings.rows.columns, expr(f"inline(array({nearest_expr}))")
        )
        return with_expressions(
            assigned_df, segment_label=segment_name("segment_kmeans")
        )

    def trait_fits(self) -> np.ndarray:
        """Return the cosine similarity (-1 to 1) of each centre (row) to each segment definition's traits (column)."""
        traits = np.array(
            [
                [definition.traits.get(name, 0.0) for name in self.features]
                for definition in SEGMENT_DEFINITIONS
            ]
        )
        norm_products = np.outer(
            np.linalg.norm(self.centres, axis=1), np.linalg.norm(traits, axis=1)
        )
        return np.divide(
            self.centres @ traits.T,
            norm_products,
            out=np.zeros_like(norm_products),
            where=norm_products > 0,
        )

    def numbered_by_kind(self) -> SegmentModel:
        """Reorder newly fitted centres to best match the segment definition at each index.

        The assignment is one-to-one, so the permutation with the highest total similarity is chosen.
        """
        if len(self.centres) != len(SEGMENT_DEFINITIONS):
            return self
        similarities = self.trait_fits()
        segment_indices = range(len(SEGMENT_DEFINITIONS))
        best_order = max(
            itertools.permutations(segment_indices),
            key=lambda order: similarities[order, segment_indices].sum(),
        )
        return replace(self, centres=self.centres[list(best_order)])
