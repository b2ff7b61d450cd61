"""Schemas of the marketplace's input and serving tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

LISTING_SCHEMA = {
    "listing_id": "string",
    "seller_id": "string",
    "category": "string",
    "make": "string",
    "year": "int",
    "condition": "string",
    "hours_used": "double",
    "asking_price": "double",
    "region": "string",
    "list_date": "date",
    "views": "int",
    "bids": "int",
    "inquiries": "int",
    "sold": "boolean",
    "days_on_market": "int",
    "final_price": "double",
}

SELLER_SCHEMA = {
    "seller_id": "string",
    "seller_type": "string",
    "tenure_years": "double",
    "total_listings": "int",
    "avg_rating": "double",
    "verified": "boolean",
}

# Each feed line has a line number followed by every listing column as a string.
FEED_LINE_SCHEMA = {"line_no": "bigint", **dict.fromkeys(LISTING_SCHEMA, "string")}


class ServingTable(NamedTuple):
    """A serving table definition: typed ``columns``, ``required`` non-key columns and load timestamp column ``stamp``.

    An ``optional`` table is skipped during a load if the input lacks its columns.
    """

    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    stamp: str | None = None
    optional: bool = False

    @property
    def key(self) -> str:
        """The primary key."""
        return next(iter(self.columns))


SERVING_TABLES = {
    "sellers": ServingTable(SELLER_SCHEMA, required=("seller_type",)),
    "listings": ServingTable(
        {
            **LISTING_SCHEMA,
            "age_years": "double",
            "price_band": "string",
            "list_year": "int",
            "list_month": "int",
        },
        required=("seller_id", "category", "asking_price"),
    ),
    "listing_features": ServingTable(
        {
            "listing_id": "string",
            "price_vs_cat_median": "double",
            "price_vs_cond_median": "double",
            "price_zscore_cat": "double",
            "log_asking_price": "double",
            "hours_per_year": "double",
            "hours_vs_cat_median": "double",
            "total_engagement": "bigint",
            "bid_rate": "double",
            "inquiry_rate": "double",
            "condition_score": "int",
            "seller_listing_count": "bigint",
            "seller_sold_rate": "double",
            "category_freq": "double",
            "region_demand_proxy": "double",
            "price_label": "string",
        }
    ),
    "listing_segments": ServingTable(
        {
            "listing_id": "string",
            "segment_kmeans": "int",
            "segment_label": "string",
            "assigned_at": "timestamp",
        },
        stamp="assigned_at",
        optional=True,
    ),
    "listing_predictions": ServingTable(
        {
            "listing_id": "string",
            "price_label_pred": "string",
            "price_label_enc_pred": "int",
            "prob_underpriced": "double",
            "prob_fair_priced": "double",
            "prob_overpriced": "double",
            "price_score": "double",
            "predicted_at": "timestamp",
        },
        stamp="predicted_at",
        optional=True,
    ),
    "segment_summaries": ServingTable(
        {
            "segment_id": "int",
            "segment_name": "string",
            "listing_count": "bigint",
            "avg_asking_price": "double",
            "median_asking_price": "double",
            "avg_age_years": "double",
            "avg_condition_score": "double",
            "avg_engagement": "double",
            "avg_sold_rate": "double",
            "avg_days_on_market": "double",
            "updated_at": "timestamp",
        },
        stamp="updated_at",
        optional=True,
    ),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
