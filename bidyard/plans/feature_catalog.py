"""Catalog of listing features, with the SQL expression and description of each."""

from __future__ import annotations

from dataclasses import dataclass

from bidyard.functions.listing import (
    AGE_BUCKET,
    CONDITION_SCORE,
    LIST_PERIOD,
    TOTAL_ENGAGEMENT,
)
from bidyard.functions.pricing import PEER_RATIO, price_class, price_label

VINTAGE_AGE = 20
HIGH_VOLUME_QUANTILE = 0.75
ENCODED_COLUMNS = ("category", "make", "region", "condition", "seller_seller_type")

# Added to the standard deviation so that constant values get a z-score of 0 instead of dividing by zero.
_EPSILON = "1e-9D"
_YEARS_IN_USE = "IF(age_years < 1, 1, age_years)"
_CATEGORY_RATIO = "try_divide(asking_price, category_median_price)"


@dataclass(frozen=True)
class Feature:
    """A SQL expression over a listing's columns and the market statistics listed in ``needs``.

    ``complete`` declares that the value is never null, so imputation can skip it.
    """

    formula: str
    meaning: str
    needs: tuple[str, ...] = ()
    complete: bool = False


FEATURES: dict[str, Feature] = {
    "price_vs_cat_median": Feature(
        _CATEGORY_RATIO,
        "Asking price as a multiple of the category's median price.",
        needs=("category_median_price",),
    ),
    "price_vs_cond_median": Feature(
        PEER_RATIO,
        "Asking price as a multiple of the median among peers of equal category and condition.",
        needs=("peer_median",),
    ),
    "price_per_year": Feature(
        f"asking_price / {_YEARS_IN_USE}",
        "Dollars asked per year of age, at least one year.",
    ),
    "log_asking_price": Feature("log1p(asking_price)", "ln(1 + asking price)."),
    "price_zscore_cat": Feature(
        f"(asking_price - category_mean_price) / (category_price_deviation + {_EPSILON})",
        "Standard deviations between the asking price and the category's mean.",
        needs=("category_mean_price", "category_price_deviation"),
    ),
    "age_bucket": Feature(
        AGE_BUCKET, "Stage of life by age: 0-3, 4-7, 8-12, 13-18 or more years."
    ),
    "is_vintage": Feature(
        f"IF(age_years >= {VINTAGE_AGE}, 1, 0)",
        f"1 from an age of {VINTAGE_AGE} years, else 0.",
        complete=True,
    ),
    "listing_age_days": Feature(
        "latest_list_day - unix_date(list_date)",
        "Days between this listing and the newest one.",
        needs=("latest_list_day",),
    ),
    "hours_per_year": Feature(
        f"hours_used / {_YEARS_IN_USE}",
        "Meter hours per year of age, at least one year.",
    ),
    "hours_vs_cat_median": Feature(
        "try_divide(hours_used, category_median_hours + 1)",
        "Meter hours as a multiple of the category's median plus one.",
        needs=("category_median_hours",),
    ),
    "log_hours_used": Feature("log1p(hours_used)", "ln(1 + meter hours)."),
    "total_engagement": Feature(
        TOTAL_ENGAGEMENT,
        "Buyer interest: a bid counts as three views and an inquiry as two.",
        complete=True,
    ),
    "bid_rate": Feature("try_divide(bids, views + 1L)", "Bids over views plus one."),
    "inquiry_rate": Feature(
        "try_divide(inquiries, views + 1L)", "Inquiries over views plus one."
    ),
    "engagement_zscore": Feature(
        f"({TOTAL_ENGAGEMENT} - mean_engagement) / (engagement_deviation + {_EPSILON})",
        "Standard deviations between the listing's engagement and the marketplace's mean.",
        needs=("mean_engagement", "engagement_deviation"),
    ),
    "log_views": Feature("log1p(views)", "ln(1 + views)."),
    "seller_listing_count": Feature(
        "seller_listings",
        "How many listings the seller has.",
        needs=("seller_listings",),
        complete=True,
    ),
    "seller_avg_price": Feature(
        "seller_price_sum / seller_listings",
        "The seller's mean asking price.",
        needs=("seller_price_sum", "seller_listings"),
        complete=True,
    ),
    "seller_sold_rate": Feature(
        "seller_sales / seller_listings",
        "The seller's sales per listing.",
        needs=("seller_sales", "seller_listings"),
        complete=True,
    ),
    "is_high_vol_seller": Feature(
        "int(seller_listings >= high_volume_from)",
        "1 if the seller is at least as large as the sellers behind three quarters of all listings.",
        needs=("seller_listings", "high_volume_from"),
        complete=True,
    ),
    "seller_verified_flag": Feature(
        "int(seller_verified)",
        "1 for a verified seller, else 0.",
        needs=("seller_verified",),
        complete=True,
    ),
    "category_freq": Feature(
        "try_divide(category_listings, all_listings)",
        "The category's share of all listings.",
        needs=("category_listings", "all_listings"),
        complete=True,
    ),
    "region_demand_proxy": Feature(
        "region_mean_engagement",
        "Mean engagement of the region's listings.",
        needs=("region_mean_engagement",),
    ),
    "region_freq": Feature(
        "try_divide(region_listings, listings_with_region)",
        "The region's share of the listings that name a region.",
        needs=("region_listings", "listings_with_region"),
    ),
    "condition_score": Feature(
        CONDITION_SCORE, "Condition from 0 (poor) to 3 (excellent).", complete=True
    ),
    "condition_price_interaction": Feature(
        f"{CONDITION_SCORE} * {_CATEGORY_RATIO}",
        "condition_score times price_vs_cat_median.",
        needs=("category_median_price",),
    ),
    "list_period": Feature(
        LIST_PERIOD, "Year and quarter of the listing date, such as 2021Q3."
    ),
    "seller_listing_velocity": Feature(
        "seller_quarters[_quarter]",
        "The seller's listings in the same quarter.",
        needs=("seller_quarters",),
        complete=True,
    ),
    "category_velocity": Feature(
        "category_quarter_listings",
        "The category's listings in the same quarter.",
        needs=("category_quarter_listings",),
        complete=True,
    ),
    "price_label": Feature(
        price_label(PEER_RATIO),
        "underpriced up to 0.8 times the peer median, fair_priced up to 1.2 times, overpriced above.",
        needs=("peer_median",),
    ),
    "price_label_enc": Feature(
        price_class(PEER_RATIO),
        "price_label as 0, 1 or 2, cheapest first.",
        needs=("peer_median",),
    ),
    **{
        f"{column}_enc": Feature(
            f"{column}_code",
            f"Place of {column} among its sorted values, from 0.",
            needs=(column, f"{column}_code"),
            complete=column in ("category", "seller_seller_type"),
        )
        for column in ENCODED_COLUMNS
    },
}

# Input features for the segment model and the price model, in the column order each model expects.
SEGMENT_FEATURES = (
    "log_asking_price",
    "price_vs_cat_median",
    "price_vs_cond_median",
    "age_years",
    "log_hours_used",
    "hours_vs_cat_median",
    "total_engagement",
    "bid_rate",
    "inquiry_rate",
    "condition_score",
    "seller_listing_count",
    "seller_sold_rate",
    "category_freq",
    "region_demand_proxy",
    "log_views",
)
PRICE_MODEL_FEATURES = (
    "log_asking_price",
    "age_years",
    "log_hours_used",
    "hours_vs_cat_median",
    "total_engagement",
    "bid_rate",
    "inquiry_rate",
    "condition_score",
    "seller_listing_count",
    "seller_sold_rate",
    "category_freq",
    "region_demand_proxy",
    "log_views",
    "seller_verified_flag",
    "seller_tenure_years",
    "seller_avg_rating",
    "listing_age_days",
    "seller_listing_velocity",
    "category_velocity",
    "category_enc",
    "make_enc",
    "region_enc",
)
