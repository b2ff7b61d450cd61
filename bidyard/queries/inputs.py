"""Shared loaders that build query inputs from a directory of marketplace tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidyard.ml.segment_model import SegmentModel
from bidyard.plans.matrices import build_segment_features
from bidyard.sources.tables import input_path, read_input


def load_segment_model(spark: SparkSession, data_dir: str) -> SegmentModel:
    """Load the saved scaler and segment centroids."""
    return SegmentModel.load(spark, input_path(data_dir, "segment_model"))


def load_segmented_listings(
    spark: SparkSession, data_dir: str, also: Sequence[str] = ()
) -> DataFrame:
    """Load listings, add the segment features plus any in ``also``, and assign segments with the saved model."""
    model = load_segment_model(spark, data_dir)
    return model.assign(
        build_segment_features(read_input(spark, data_dir, "listings"), also)
    )
