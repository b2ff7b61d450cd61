"""SQL expressions for row-level listing features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidyard.functions.formulas import (
    with_expressions,
    right_closed_bins,
    map_values_expr,
)

# Fixed reference year for equipment age, so results do not depend on the run date.
BASE_YEAR = 2024

# Price bands in dollars and age buckets in years, as (upper bound, label).
PRICE_BANDS = (
    (10_000, "<$10K"),
    (30_000, "$10K–$30K"),
    (75_000, "$30K–$75K"),
    (150_000, "$75K–$150K"),
    (1_000_000, ">$150K"),
)
AGE_BUCKETS = (
    (3, "0-3yr"),
    (7, "4-7yr"),
    (12, "8-12yr"),
    (18, "13-18yr"),
    (100, "18+yr"),
)

# Ordinal encoding from worst to best; unknown conditions default to Fair.
CONDITION_SCORES = {"Poor": 0, "Fair": 1, "Good": 2, "Excellent": 3}

PRICE_BAND = right_closed_bins("asking_price", 0, PRICE_BANDS)
AGE_BUCKET = right_closed_bins("age_years", -1, AGE_BUCKETS)
CONDITION_SCORE = map_values_expr(
    "condition", CONDITION_SCORES, CONDITION_SCORES["Fair"]
)
TOTAL_ENGAGEMENT = "(views + 3L * bids + 2L * inquiries)"
LIST_PERIOD = "concat(year(list_date), 'Q', quarter(list_date))"

# The sold column is a boolean in the store and an integer in the clean table; these expressions handle both.
IS_SOLD = "boolean(sold)"
SOLD_RATE = f"avg(int({IS_SOLD}))"


def age_years(base_year: int = BASE_YEAR) -> str:
    """Return an expression for equipment age, which is negative for a year after ``base_year``."""
    return f"({base_year} - double(year))"


def with_age(listings: DataFrame) -> DataFrame:
    """Add ``age_years`` unless cleaning already added it, possibly with a different base year."""
    return (
        listings
        if "age_years" in listings.columns
        else with_expressions(listings, age_years=age_years())
    )
