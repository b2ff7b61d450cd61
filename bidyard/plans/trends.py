"""Compute market trends over time and by region, and conversion by seller verification status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from bidyard.functions.formulas import with_expressions, literal
from bidyard.functions.listing import IS_SOLD, SOLD_RATE, TOTAL_ENGAGEMENT
from bidyard.operators.grouping import summarize
from bidyard.operators.quantiles import Quantile
from bidyard.operators.ranking import with_rank
from bidyard.plans.sellers import join_profiles
from bidyard.runtime import checkpoint_with_metrics


def compute_weekly_trend(listings: DataFrame) -> DataFrame:
    """Compute volume, median price and sold rate per category and Monday-to-Sunday week.

    ``count_change`` is the change from the previous calendar week, which counts as 0 if it had no listings.
    """
    weekly_stats = summarize(
        with_expressions(
            listings.filter("list_date IS NOT NULL"),
            week_start="date_sub(list_date, weekday(list_date))",
        ),
        ["category", "week_start"],
        listing_count="count(*)",
        median_price=Quantile("asking_price"),
        sold_rate=SOLD_RATE,
    )
    prev_week_window = "PARTITION BY category ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return with_expressions(
        weekly_stats,
        count_change=f"listing_count - coalesce(sum(listing_count) OVER ({prev_week_window}), 0)",
    )


def compute_seasonal_pattern(labelled: DataFrame) -> DataFrame:
    """Compute volume and price index per category and month of the year.

    The price index is the median ratio to the peer median, which controls for each month's equipment mix.
    """
    return summarize(
        with_expressions(
            labelled.filter("list_date IS NOT NULL"), list_month="month(list_date)"
        ),
        ["category", "list_month"],
        listing_count="count(*)",
        volume_share="count(*) / sum(count(*)) OVER (PARTITION BY category)",
        price_index=Quantile("price_vs_cond_median"),
    )


def verified_seller_conversion(listings: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute sold rate and time to sale by seller type and verification status."""
    activity = summarize(
        listings,
        ["seller_id"],
        listings="count(*)",
        sales=f"count_if({IS_SOLD})",
        timed_sales=f"count(days_on_market) FILTER (WHERE {IS_SOLD})",
        days=f"sum(days_on_market) FILTER (WHERE {IS_SOLD})",
    )
    conversion_stats = summarize(
        with_expressions(
            join_profiles(activity, sellers),
            seller_type="seller_seller_type",
            verified="seller_verified",
        ),
        ["seller_type", "verified"],
        seller_count="count(*)",
        listing_count="sum(listings)",
        sold_rate="sum(sales) / sum(listings)",
        avg_days_to_sale="try_divide(sum(days), sum(timed_sales))",
    )
    unverified_rate = (
        "max(IF(verified, NULL, sold_rate)) OVER (PARTITION BY seller_type)"
    )
    return with_expressions(
        conversion_stats,
        sold_rate_lift=f"IF(verified, try_divide(sold_rate, {unverified_rate}), NULL)",
    )


def compute_expansion_priorities(listings: DataFrame) -> DataFrame:
    """Rank non-blank regions by share of total engagement, which reflects both volume and buyer activity.

    ``demand_index`` is engagement share divided by listing share; values above 1 indicate undersupply.
    """
    region_stats = summarize(
        listings.filter("region != ''"),
        ["region"],
        listing_count="count(*)",
        seller_count="count(DISTINCT seller_id)",
        sold_rate=SOLD_RATE,
        engagement=f"sum(double({TOTAL_ENGAGEMENT}))",
    )
    checkpointed, totals = checkpoint_with_metrics(
        region_stats, listings="sum(listing_count)", engagement="sum(engagement)"
    )
    demand_share = f"try_divide(engagement, {literal(totals['engagement'])})"
    shares = with_expressions(
        checkpointed,
        demand_share=demand_share,
        demand_index=f"{demand_share} / (listing_count / {literal(totals['listings'])})",
    )
    return with_rank(shares, "priority", [desc("engagement"), "region"]).drop(
        "engagement"
    )
