"""Train, assign, profile and evaluate listing segments."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from bidyard.functions.formulas import with_expressions, literal, aliased_columns
from bidyard.jobs import scoring, segmentation
from bidyard.ml.cluster_quality import davies_bouldin, mean_silhouettes
from bidyard.ml.components import with_principal_components
from bidyard.ml.hierarchy import LEVELS
from bidyard.ml.points import PointSet
from bidyard.plans import segments
from bidyard.plans.matrices import build_segment_features
from bidyard.queries.inputs import load_segment_model, load_segmented_listings
from bidyard.runtime import materialize, resolve_output_dir
from bidyard.sources.tables import read_input


def segment_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit five segments, assign every listing, and save the model, segment profiles and trial results."""
    listings = build_segment_features(read_input(spark, data_dir, "listings")).stored(
        *segments.PROFILE_MEASURES
    )
    segmented_df = segmentation.learn(listings, resolve_output_dir(spark, out_dir))
    return segmented_df.select(
        "listing_id", "segment_kmeans", "segment_label", "distance"
    )


def select_segment_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report inertia and silhouette scores for two to eight segments, to help choose the segment count."""
    return segmentation.try_segment_counts(
        _load_points(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def compare_segment_starts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all twenty k-means initializations to completion, compare them and identify the best."""
    return segmentation.compare_starts(
        _load_points(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def hierarchical_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group all listings into two to five hierarchical clusters, as an alternative to k-means."""
    clustered_df = segmentation.build_hierarchy(
        _load_points(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    return clustered_df.select("listing_id", *(f"level_{level}" for level in LEVELS))


def compare_segment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well k-means and hierarchical clustering separate the same listings."""
    return segmentation.compare_methods(_load_points(spark, data_dir))


def refit_saved_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the model with a warm start from the saved centroids, so that segment IDs stay stable."""
    saved_model = load_segment_model(spark, data_dir)
    return segmentation.refit(
        _load_points(spark, data_dir), saved_model, resolve_output_dir(spark, out_dir)
    )


def name_segments_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit new segments and assign each the business name and strategy that match its profile."""
    listings = build_segment_features(read_input(spark, data_dir, "listings"))
    return segmentation.name_new_segments(listings.stored(*segments.SUMMARY_MEASURES))


def project_two_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all listings onto the first two principal components, for plotting the segments."""
    return with_principal_components(_load_points(spark, data_dir)).select(
        "listing_id", "pc1", "pc2", "explained_1", "explained_2"
    )


def assign_saved_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign every listing to the nearest saved centroid and write the assignments."""
    model = load_segment_model(spark, data_dir)
    listings = read_input(spark, data_dir, "listings")
    return scoring.assign_segments(
        listings, model, resolve_output_dir(spark, out_dir)
    ).drop("assigned_at")


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings in each saved segment, to monitor data drift."""
    return segments.sizes(load_segmented_listings(spark, data_dir))


def segment_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each saved segment by the mean and median of eleven listing measures."""
    measures_df = load_segmented_listings(spark, data_dir).select(
        "segment_kmeans", *segments.PROFILE_MEASURES
    )
    return segmentation.publish_profiles(
        materialize(measures_df), resolve_output_dir(spark, out_dir)
    )


def segment_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed density of asking prices in each saved segment."""
    return segments.price_density(load_segmented_listings(spark, data_dir))


def segment_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved segment's listings per cell of a grid over the first two principal components."""
    return segments.map_cells(
        with_principal_components(_load_segmented_points(spark, data_dir))
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of the saved segments to measure their separation."""
    points = _load_segmented_points(spark, data_dir)
    (silhouette,) = mean_silhouettes(points, [points.rows.segment_kmeans])
    counts_df = points.rows.agg(
        *aliased_columns(
            listing_count="count(*)",
            segment_count="int(count(DISTINCT segment_kmeans))",
        )
    )
    return with_expressions(counts_df, silhouette=f"double({literal(silhouette)})")


def segment_davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin index of the saved segments to measure their compactness and separation."""
    return davies_bouldin(_load_segmented_points(spark, data_dir))


def stale_listings_to_reengage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings in the aging segment that are unsold after more than two weeks, for a re-engagement campaign."""
    return segments.stale_listings(
        load_segmented_listings(spark, data_dir, also=["price_label"])
    )


def featured_fast_moving_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unsold listings in the fast-moving segment for featured placement within each category."""
    return segments.featured_deals(load_segmented_listings(spark, data_dir))


def _load_points(spark: SparkSession, data_dir: str) -> PointSet:
    return PointSet.of(
        build_segment_features(read_input(spark, data_dir, "listings")).stored()
    )


def _load_segmented_points(spark: SparkSession, data_dir: str) -> PointSet:
    model = load_segment_model(spark, data_dir)
    listings = build_segment_features(read_input(spark, data_dir, "listings"))
    return PointSet.of(
        replace(listings, rows=model.assign(listings)).stored(
            "segment_kmeans", "segment_label"
        )
    )
