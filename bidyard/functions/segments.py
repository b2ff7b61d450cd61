"""Business definitions of the five listing segments."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from bidyard.functions.formulas import map_values_expr


class SegmentDefinition(NamedTuple):
    """A segment's business name, recommended strategy and distinguishing feature weights."""

    name: str
    strategy: str
    traits: Mapping[str, float]


# Ordered by segment ID. A positive trait weight means above average, a negative one below average.
SEGMENT_DEFINITIONS = (
    SegmentDefinition(
        "Premium High-Demand",
        "Hold the price and show these first when buyers browse a category.",
        {
            "price_vs_cat_median": 1,
            "condition_score": 1,
            "age_years": -1,
            "total_engagement": 0.5,
        },
    ),
    SegmentDefinition(
        "Aging Low-Engagement",
        "Refresh the listing, or move it from a fixed price to an auction.",
        {
            "age_years": 1,
            "log_hours_used": 1,
            "log_views": -1,
            "log_asking_price": -0.5,
        },
    ),
    SegmentDefinition(
        "Value Fleet Inventory",
        "Offer the seller volume terms and bundles across categories.",
        {"seller_listing_count": 1},
    ),
    SegmentDefinition(
        "Hot Fast-Moving Deals",
        "Alert buyers at once and court more sellers of such equipment.",
        {"bid_rate": 1, "total_engagement": 1, "price_vs_cond_median": -0.5},
    ),
    SegmentDefinition(
        "Niche Specialty Equipment",
        "Reach specialist buyers and back the price with an appraisal.",
        {"category_freq": -1},
    ),
)
SEGMENT_COUNT = len(SEGMENT_DEFINITIONS)
SEGMENT_NAMES = {
    segment_id: definition.name
    for segment_id, definition in enumerate(SEGMENT_DEFINITIONS)
}
AGING_SEGMENT = 1
FAST_MOVING_SEGMENT = 3


def segment_name(segment_id: str, names: Mapping[int, str] = SEGMENT_NAMES) -> str:
    """Map a segment ID to its name, falling back to 'Segment n' for unknown IDs."""
    return f"coalesce({map_values_expr(segment_id, names)}, concat('Segment ', {segment_id}))"
