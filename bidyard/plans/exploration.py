"""Summary tables for the exploratory charts. Each works on both stored and cleaned listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from bidyard.functions.formulas import with_expressions, literal, aliased_columns
from bidyard.functions.listing import SOLD_RATE, with_age
from bidyard.functions.pricing import TARGET
from bidyard.operators.distributions import (
    HistogramSpec,
    correlations,
    compute_histograms,
)
from bidyard.operators.grouping import summarize, collect_aggregates
from bidyard.operators.joins import join_lookups
from bidyard.operators.quantiles import (
    Quantile,
    build_quantile_lookup,
    collect_global_quantiles,
)
from bidyard.operators.ranking import with_rank
from bidyard.plans.features import with_features
from bidyard.runtime import (
    checkpoint,
    run_concurrently,
    create_local_dataframe,
    checkpoint_with_metrics,
)

DESCRIBED_COLUMNS = (
    "asking_price",
    "hours_used",
    "age_years",
    "views",
    "bids",
    "inquiries",
    "days_on_market",
)
CORRELATED_COLUMNS = (
    "asking_price",
    "age_years",
    "hours_used",
    "views",
    "bids",
    "inquiries",
    "days_on_market",
    "sold",
)
TARGET_CORRELATES = (
    "log_asking_price",
    "age_years",
    "log_hours_used",
    "total_engagement",
    "bid_rate",
    "inquiry_rate",
    "condition_score",
    "seller_sold_rate",
    "category_freq",
    "region_demand_proxy",
)
ENGAGEMENT_CORRELATES = (
    "condition_score",
    "price_vs_cond_median",
    "log_asking_price",
    "age_years",
    "log_hours_used",
    "seller_avg_rating",
    "seller_tenure_years",
    "seller_verified_flag",
)

# Cap long tails first, or nearly all values would fall in the first bin.
LISTING_HISTOGRAMS = {
    "asking_price": HistogramSpec("asking_price", 60),
    "log_asking_price": HistogramSpec("log1p(asking_price)", 60),
    "views": HistogramSpec("views", 40, cap_at=0.99),
    "bids": HistogramSpec("bids", 40, cap_at=0.99),
    "inquiries": HistogramSpec("inquiries", 40, cap_at=0.99),
}
SELLER_HISTOGRAMS = {
    "listings": HistogramSpec("least(listing_count, 50)", 30),
    "sold_rate": HistogramSpec("sold_rate", 30),
}

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def overview(listings: DataFrame) -> DataFrame:
    """Return one row with listing, seller, category and region counts, sold rate, price statistics and null count."""
    return listings.agg(
        *aliased_columns(
            listing_count="count(*)",
            seller_count="count(DISTINCT seller_id)",
            category_count="count(DISTINCT category)",
            region_count="count(DISTINCT region)",
            sold_rate="avg(int(sold))",
            min_price="min(asking_price)",
            max_price="max(asking_price)",
            avg_price="avg(asking_price)",
            null_cells=null_count_expr(listings.columns),
        )
    )


def preview(listings: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` listings ordered by ID."""
    return listings.orderBy("listing_id").limit(count)


def null_count_expr(columns: Sequence[str]) -> str:
    """Build an aggregate expression for the total number of nulls in ``columns``."""
    return (
        f"coalesce(sum({' + '.join(f'int(`{name}` IS NULL)' for name in columns)}), 0)"
    )


def missing_values(table: DataFrame) -> DataFrame:
    """Return the null count and null rate of each column that contains nulls."""
    null_exprs = {name: f"count_if(`{name}` IS NULL)" for name in table.columns}
    counts_df = table.agg(
        *aliased_columns(
            row_count="count(*)",
            total_nulls=" + ".join(null_exprs.values()),
            **null_exprs,
        )
    )
    unpivoted_df = counts_df.unpivot(
        ["row_count", "total_nulls"], table.columns, "column_name", "null_count"
    )
    null_share = aliased_columns(null_share="null_count / row_count")
    return unpivoted_df.filter("null_count > 0").select(
        "column_name", "null_count", *null_share, "total_nulls"
    )


def compute_value_counts(table: DataFrame, *columns: str) -> DataFrame:
    """Return the row count and share of all rows for each distinct value of ``columns``."""
    counts_df = summarize(table, columns, listing_count="count(*)")
    checkpointed_df, metrics = checkpoint_with_metrics(
        counts_df, total="sum(listing_count)"
    )
    return with_expressions(
        checkpointed_df, share=f"listing_count / {literal(metrics['total'])}"
    )


def describe(
    listings: DataFrame, columns: Sequence[str] = DESCRIBED_COLUMNS
) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    df = with_age(listings)
    stats_exprs = {
        name: f"struct(count({name}), avg({name}), stddev_samp({name}), double(min({name})), double(max({name})))"
        for name in columns
    }
    quartiles = {
        f"{name}_{label}": Quantile(name, fraction)
        for name in columns
        for label, fraction in _QUARTILES.items()
    }
    column_stats, quartile_values = run_concurrently(
        listings.sparkSession,
        lambda: collect_aggregates(df, **stats_exprs),
        lambda: collect_global_quantiles(df, quartiles),
    )
    summary_rows = [
        (
            name,
            count,
            mean,
            stddev,
            min_value,
            *(quartile_values[f"{name}_{label}"] for label in _QUARTILES),
            max_value,
        )
        for name, (count, mean, stddev, min_value, max_value) in column_stats.items()
    ]
    stats_schema = ", ".join(
        f"{name} double" for name in ("mean", "std", "min", *_QUARTILES, "max")
    )
    return create_local_dataframe(
        listings.sparkSession,
        summary_rows,
        f"column_name string, value_count bigint, {stats_schema}",
    )


def listing_histograms(listings: DataFrame) -> DataFrame:
    """Compute histograms of price and buyer engagement across listings."""
    return compute_histograms(listings, LISTING_HISTOGRAMS, "listing_count")


def seller_histograms(listings: DataFrame) -> DataFrame:
    """Compute histograms of listing count and sold rate across sellers."""
    seller_stats_df = checkpoint(
        compute_seller_statistics(listings).select("listing_count", "sold_rate")
    )
    return compute_histograms(seller_stats_df, SELLER_HISTOGRAMS, "seller_count")


def compute_seller_statistics(listings: DataFrame) -> DataFrame:
    """Return the listing count, sold rate and mean price for each seller."""
    return summarize(
        listings,
        ["seller_id"],
        listing_count="count(*)",
        sold_rate=SOLD_RATE,
        avg_price="avg(asking_price)",
    )


def top_sellers(listings: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` sellers with the most listings."""
    seller_stats_df, metrics = checkpoint_with_metrics(
        compute_seller_statistics(listings), sellers="count(*)"
    )
    top_df = seller_stats_df.orderBy(desc("listing_count"), "seller_id").limit(count)
    rank = aliased_columns(
        rank="row_number() OVER (ORDER BY listing_count DESC, seller_id)"
    )
    return top_df.select(
        *rank, "*", *aliased_columns(total_sellers=f"bigint({metrics['sellers']})")
    )


def rank_by_volume(
    groups_df: DataFrame, key: str, output_col: str = "rank"
) -> DataFrame:
    """Rank groups from 1 by descending ``listing_count``, breaking ties by ``key`` with nulls first."""
    ranked_df = with_rank(groups_df, output_col, [desc("listing_count"), key])
    return ranked_df.select(
        key,
        *aliased_columns(**{output_col: f"int({output_col})"}),
        *(c for c in groups_df.columns if c != key),
    )


def category_statistics(listings: DataFrame) -> DataFrame:
    """Rank categories by listing count, with mean and median price and sold rate."""
    category_stats_df = summarize(
        listings,
        ["category"],
        listing_count="count(*)",
        avg_price="avg(asking_price)",
        median_price=Quantile("asking_price"),
        sold_rate=SOLD_RATE,
    )
    return rank_by_volume(category_stats_df, "category")


def region_statistics(listings: DataFrame) -> DataFrame:
    """Rank regions by listing count, with mean price, sold rate and mean views."""
    region_stats_df = summarize(
        listings.filter("region IS NOT NULL"),
        ["region"],
        listing_count="count(*)",
        avg_price="avg(asking_price)",
        sold_rate=SOLD_RATE,
        avg_views="avg(views)",
    )
    return rank_by_volume(region_stats_df, "region")


def condition_price_boxes(listings: DataFrame) -> DataFrame:
    """Compute box plot statistics of price per condition, with outlier fences 1.5 * IQR beyond the quartiles."""
    df = listings.filter("condition IS NOT NULL")
    quartiles = {
        "q1": Quantile("asking_price", 0.25),
        "median_price": Quantile("asking_price"),
        "q3": Quantile("asking_price", 0.75),
    }
    flagged_df = with_expressions(
        join_lookups(df, build_quantile_lookup(df, ["condition"], quartiles)),
        too_low="asking_price < q1 - 1.5D * (q3 - q1)",
        too_high="asking_price > q3 + 1.5D * (q3 - q1)",
    )
    return summarize(
        flagged_df,
        ["condition"],
        listing_count="count(*)",
        sold_rate=SOLD_RATE,
        **{name: f"min({name})" for name in quartiles},
        whisker_low="min(IF(too_low, q1, least(asking_price, q1)))",
        whisker_high="max(IF(too_high, q3, greatest(asking_price, q3)))",
        outlier_count="count_if(too_low OR too_high)",
    )


def correlation_matrix(
    listings: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Return the lower triangle of the correlation matrix for ``columns``."""
    pairs = [
        (col_x, col_y)
        for index, col_x in enumerate(columns)
        for col_y in columns[:index]
    ]
    return correlations(with_age(listings), pairs)


def target_correlations(
    listings: DataFrame, features: Sequence[str] = TARGET_CORRELATES
) -> DataFrame:
    """Correlate each feature with the price class, without imputing nulls on either side."""
    return _compute_outcome_correlations(
        TARGET, features, with_features(listings, [*features, TARGET])
    )


def engagement_correlations(
    listings: DataFrame,
    sellers: DataFrame | None = None,
    features: Sequence[str] = ENGAGEMENT_CORRELATES,
) -> DataFrame:
    """Correlate buyer engagement with equipment condition, price and seller reputation features."""
    features_df = with_features(listings, [*features, "total_engagement"], sellers)
    return _compute_outcome_correlations("total_engagement", features, features_df)


def _compute_outcome_correlations(
    outcome: str, features: Sequence[str], df: DataFrame
) -> DataFrame:
    correlations_df = correlations(df, [(name, outcome) for name in features])
    return correlations_df.selectExpr(
        "variable_x AS feature", "pair_count", "correlation"
    )
