"""Write the source tables for exploratory charts of listings, price labels and segments."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from bidyard.jobs import layout
from bidyard.ml.components import with_principal_components
from bidyard.ml.points import PointSet
from bidyard.plans import exploration, pricing, segments
from bidyard.plans.feature_catalog import SEGMENT_FEATURES
from bidyard.plans.matrices import FeatureSet
from bidyard.runtime import run_concurrently
from bidyard.sources.tables import publish, publish_records

log = logging.getLogger(__name__)

Sections = Mapping[str, Callable[[DataFrame], DataFrame]]


def _build_segment_map(segmented: DataFrame) -> DataFrame:
    return segments.map_cells(
        with_principal_components(
            PointSet.of(FeatureSet.from_table(segmented, SEGMENT_FEATURES))
        )
    )


LISTING_SECTIONS: Sections = {
    "overview": exploration.overview,
    "preview": exploration.preview,
    "missing_values": exploration.missing_values,
    "numeric_columns": exploration.describe,
    "listing_histograms": exploration.listing_histograms,
    "seller_histograms": exploration.seller_histograms,
    "categories": exploration.category_statistics,
    "conditions": exploration.condition_price_boxes,
    "regions": exploration.region_statistics,
    "top_sellers": exploration.top_sellers,
    "correlations": exploration.correlation_matrix,
}
LABEL_SECTIONS: Sections = {
    "class_balance": pricing.class_balance,
    "label_outcomes": pricing.label_outcomes,
    "target_correlations": exploration.target_correlations,
    "engagement_correlations": exploration.engagement_correlations,
}
SEGMENT_SECTIONS: Sections = {
    "segment_sizes": segments.sizes,
    "segment_profiles": segments.profiles,
    "segment_price_density": segments.price_density,
    "segment_map": _build_segment_map,
}


def explore_listings(listings: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Publish the shape and all report sections for a stored listing table."""
    shape = {
        "rows": listings.count(),
        "columns": len(listings.columns),
        "types": dict(listings.dtypes),
    }
    log.info("Exploring listings of shape %s", shape)
    publish_records(
        listings.sparkSession, [shape], f"{out_dir}/{layout.EXPLORATION}/shape"
    )
    return _publish_sections(listings, LISTING_SECTIONS, out_dir)


def explore_labels(feature_table: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Publish the price label distribution, outcomes and correlations for a stored feature table."""
    return _publish_sections(feature_table, LABEL_SECTIONS, out_dir)


def explore_segments(segmented: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Publish the sizes, profiles, price densities and PCA map of the segments in a stored feature table."""
    return _publish_sections(segmented, SEGMENT_SECTIONS, out_dir)


def _publish_sections(
    df: DataFrame, sections: Sections, out_dir: str
) -> dict[str, DataFrame]:
    """Publish all sections concurrently, since each reads only the columns it needs."""

    def publish_section(name: str) -> DataFrame:
        return publish(sections[name](df), f"{out_dir}/{layout.EXPLORATION}/{name}")

    published = run_concurrently(
        df.sparkSession, *(partial(publish_section, name) for name in sections)
    )
    return dict(zip(sections, published, strict=True))
