"""Streaming alerts for incoming listings that are mispriced relative to stored peer listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.functions.formulas import with_expressions
from bidyard.functions.pricing import (
    FAIR_PRICED,
    PEER_KEYS,
    PEER_RATIO,
    PRICE_CLASSES,
    price_label,
)
from bidyard.operators.joins import join_lookups
from bidyard.operators.quantiles import Quantile, build_quantile_lookup
from bidyard.plans.feed import normalize_labels, cast_listing_columns
from bidyard.streaming.batch_table import BatchTable
from bidyard.streaming.ordered import OrderedFeedJob, get_earliest_line_per_key


class PriceAlerts(OrderedFeedJob):
    """Emit one alert per unsold listing and price label, from the earliest matching line. Alerts are append-only."""

    name = "price_alerts"

    def __init__(self, spark: SparkSession, folder: str, listings: DataFrame):
        super().__init__(spark, folder)
        self.listings = listings
        self.alerts = BatchTable(
            spark,
            f"{folder}/alerts",
            "listing_id string, price_label string, line_no bigint, seller_id string,"
            " asking_price double, peer_median double",
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        """Return a stream of new alerts. Peer medians are fixed when the stream starts."""
        medians = build_quantile_lookup(
            self.listings, PEER_KEYS, {"peer_median": Quantile("asking_price")}
        )
        unsold = normalize_labels(cast_listing_columns(feed), PEER_KEYS).filter(
            "listing_id IS NOT NULL AND sold = 0"
        )
        labelled = with_expressions(
            join_lookups(unsold, medians, keyed_like=self.listings),
            price_label=price_label(PEER_RATIO),
        )
        flagged = labelled.filter(f"price_label != '{PRICE_CLASSES[FAIR_PRICED]}'")
        return get_earliest_line_per_key(
            flagged,
            ["listing_id", "price_label"],
            "seller_id",
            "asking_price",
            "peer_median",
        )

    def store_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Append the batch's alerts."""
        self.alerts.write(lines, batch_id)

    def result(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.alerts.read()
