"""Compute listing features from market statistics.

Statistics are aggregated per group and joined back to the listings, never computed with a window
over listing rows. Only those required by the requested features are computed, and they share scans:
one for all aggregates, two for all medians, and one more only for quarterly seller counts.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from bidyard.errors import MissingInputError
from bidyard.functions.formulas import (
    with_expressions,
    literal,
    aliased_columns,
    stable_mean,
)
from bidyard.functions.listing import TOTAL_ENGAGEMENT, with_age
from bidyard.functions.pricing import PEER_KEYS
from bidyard.operators.grouping import dense_codes, summarize, summarize_grouping_sets
from bidyard.operators.joins import Lookup, join_lookups
from bidyard.operators.quantiles import Quantile, collect_global_quantiles
from bidyard.plans.feature_catalog import (
    ENCODED_COLUMNS,
    FEATURES,
    HIGH_VOLUME_QUANTILE,
)
from bidyard.plans.sellers import (
    MEDIAN_IMPUTED_COLUMNS,
    PROFILE_COLUMNS,
    join_and_impute_profiles,
)
from bidyard.runtime import run_concurrently

MARKETPLACE_STATISTICS = {
    "all_listings": "count(*)",
    "listings_with_region": "count(region)",
    "latest_list_day": "unix_date(max(list_date))",
    "mean_engagement": stable_mean(TOTAL_ENGAGEMENT),
    "engagement_deviation": f"stddev_samp({TOTAL_ENGAGEMENT})",
}

GROUP_STATISTICS = {
    ("category",): {
        "category_listings": "count(*)",
        "category_mean_price": stable_mean("asking_price"),
        "category_price_deviation": "stddev_samp(asking_price)",
        "category_median_price": Quantile("asking_price"),
        "category_median_hours": Quantile("hours_used"),
    },
    PEER_KEYS: {"peer_median": Quantile("asking_price")},
    ("category", "_quarter"): {"category_quarter_listings": "count(*)"},
    ("region",): {
        "region_listings": "count(*)",
        "region_mean_engagement": f"avg({TOTAL_ENGAGEMENT})",
    },
}

_SELLER = ("seller_id",)
SELLER_TOTALS = {
    "seller_listings": "count(*)",
    "seller_price_sum": "sum(asking_price)",
    "seller_sales": "sum(int(sold))",
}

# Listings without a date are grouped into a separate quarter, which needs a non-null key.
_QUARTER_KEY = "coalesce(10 * year(list_date) + quarter(list_date), 0)"


@dataclass(frozen=True)
class MarketStatistics:
    """Peer group, seller and marketplace statistics required to compute a set of features.

    ``with_gaps`` names the ``probed`` expressions that were null for at least one listing.
    """

    constants: Mapping[str, Any]
    lookups: tuple[Lookup, ...]
    with_gaps: tuple[str, ...] = ()

    @classmethod
    def learn(
        cls,
        listings: DataFrame,
        features: Sequence[str],
        sellers: DataFrame | None = None,
        probed: Mapping[str, str] | None = None,
    ) -> MarketStatistics:
        """Compute the statistics for ``features``. ``sellers`` is needed only to supply missing profile columns."""
        indexed_exprs = enumerate((probed or {}).items())
        null_bits = {
            name: f"IF(({expr}) IS NULL, {1 << bit}L, 0L)"
            for bit, (name, expr) in indexed_exprs
        }
        df = with_expressions(
            _with_row_keys(listings), _gap_bits=" | ".join(["0L", *null_bits.values()])
        )
        inputs = _find_missing_inputs(df, features)
        global_aggs = _select_statistics(MARKETPLACE_STATISTICS, inputs) | (
            {"_gaps": "bit_or(_gap_bits)"} if null_bits else {}
        )
        group_aggs = {
            keys: required
            for keys, available in GROUP_STATISTICS.items()
            if (required := _select_statistics(available, inputs))
        }
        encoded_columns = [
            column
            for column in ENCODED_COLUMNS
            if f"{column}_code" in inputs and column in df.columns
        ]
        seller_inputs = inputs & {*SELLER_TOTALS, *PROFILE_COLUMNS, "seller_quarters"}

        grouping_sets = (
            {(column,): {} for column in encoded_columns}
            | group_aggs
            | ({(): global_aggs} if global_aggs else {})
        )
        seller_aggs = {
            "seller_listings": "count(*)",
            **_select_statistics(SELLER_TOTALS, inputs),
        }
        if seller_inputs and "seller_quarters" not in inputs:
            grouping_sets[_SELLER] = seller_aggs
        tables = summarize_grouping_sets(df, grouping_sets)

        actions = [lambda: tables[()].first().asDict() if global_aggs else {}]
        # Join the seller table first: if it is too large to broadcast, rows are shuffled while still narrow.
        if seller_inputs:
            activity = (
                tables[_SELLER]
                if _SELLER in tables
                else _aggregate_quarterly_activity(df, seller_aggs)
            )
            actions.append(partial(_build_seller_lookup, activity, inputs, sellers))
        actions += [partial(Lookup.store, tables[keys], keys) for keys in group_aggs]
        actions += [
            partial(dense_codes, tables[column,], column, f"{column}_code")
            for column in encoded_columns
        ]
        constants, *lookups = run_concurrently(listings.sparkSession, *actions)
        for column in PROFILE_COLUMNS:
            if f"{column}_code" in inputs and column not in encoded_columns:
                lookups.append(dense_codes(lookups[0].table, column, f"{column}_code"))
        null_mask = constants.pop("_gaps", None) or 0
        return cls(
            constants,
            tuple(lookups),
            tuple(name for bit, name in enumerate(null_bits) if null_mask >> bit & 1),
        )

    def apply(self, listings: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``features``, a subset of those passed to ``learn``. Statistics requested by name are added as is."""
        df = _with_row_keys(listings)
        inputs = _find_missing_inputs(df, features)
        df = join_lookups(
            df,
            *(
                lookup
                for lookup in self.lookups
                if inputs.intersection(lookup.table.columns)
            ),
        )
        df = with_expressions(
            df, **{name: literal(value) for name, value in self.constants.items()}
        )
        feature_exprs = {
            name: _resolve_formula(name)
            for name in features
            if name not in listings.columns
        }
        return df.select(*listings.columns, *aliased_columns(**feature_exprs))


def with_features(
    listings: DataFrame, features: Sequence[str], sellers: DataFrame | None = None
) -> DataFrame:
    """Add ``features`` to the listings, using statistics computed from the same listings."""
    return MarketStatistics.learn(listings, features, sellers).apply(listings, features)


def _resolve_formula(name: str) -> str:
    return FEATURES[name].formula if name in FEATURES else name


def _find_missing_inputs(df: DataFrame, features: Sequence[str]) -> set[str]:
    """Return the statistics and profile columns that ``df`` still needs to compute its missing ``features``."""
    missing_features = set(features) - set(df.columns)
    dependencies = {
        dep
        for name in missing_features
        for dep in (FEATURES[name].needs if name in FEATURES else [name])
    }
    return dependencies - set(df.columns)


def _select_statistics(
    statistics: Mapping[str, Any], inputs: Collection[str]
) -> dict[str, Any]:
    return {name: statistic for name, statistic in statistics.items() if name in inputs}


def _with_row_keys(listings: DataFrame) -> DataFrame:
    return with_expressions(with_age(listings), _quarter=_QUARTER_KEY)


def _aggregate_quarterly_activity(df: DataFrame, aggs: Mapping[str, str]) -> DataFrame:
    """Aggregate seller totals and a map of listing counts, bounded at one entry per calendar quarter."""
    # Repartition by seller first to build one list per seller, instead of shuffling and merging one per quarter.
    return summarize(
        summarize(df, ["seller_id", "_quarter"], **aggs).repartition("seller_id"),
        ["seller_id"],
        **{name: f"sum({name})" for name in aggs},
        seller_quarters="map_from_entries(collect_list(struct(_quarter, seller_listings)))",
    )


def _build_seller_lookup(
    activity: DataFrame, inputs: Collection[str], sellers: DataFrame | None
) -> Lookup:
    """Build a single lookup for all seller columns, so listings are shuffled by seller at most once."""
    if _select_statistics(PROFILE_COLUMNS, inputs):
        impute_columns = [name for name in MEDIAN_IMPUTED_COLUMNS if name in inputs]
        lookup = join_and_impute_profiles(
            activity, _require_sellers(sellers), impute_columns
        ).lookup
    else:
        lookup = Lookup.store(activity, ["seller_id"])
    if "high_volume_from" not in inputs:
        return lookup
    quantiles = {"high": Quantile("seller_listings", HIGH_VOLUME_QUANTILE)}
    threshold = collect_global_quantiles(
        lookup.table, quantiles, weight="seller_listings"
    )["high"]
    return replace(
        lookup,
        table=with_expressions(
            lookup.table, high_volume_from=f"double({literal(threshold)})"
        ),
    )


def _require_sellers(sellers: DataFrame | None) -> DataFrame:
    if sellers is None:
        raise MissingInputError(
            "Profile features need the seller table, or listings that carry seller profiles."
        )
    return sellers
