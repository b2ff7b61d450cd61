"""Check queries against hand-calculated results on a synthetic dataset of eight listings."""

from datetime import date
from math import log, sqrt

import pytest

from tests import markets
from tests.support import QUERIES

# A Monday, the Sunday of the same week, the Monday after an empty week, and a Monday in the next quarter.
MONDAY = date(2020, 12, 28)
SUNDAY = date(2021, 1, 3)
LATER = date(2021, 1, 11)
APRIL = date(2021, 4, 5)
LISTING_COLUMNS = "listing_id seller_id category condition asking_price year hours_used region list_date views bids sold".split()
# Cranes in Good condition have a median price of 100, so B and D fall exactly on the fair-price thresholds.
# Scrap has a median price of 0, and Rollers has only one listing.
LISTINGS = [
    ("A", "S1", "Cranes", "Good", 10.0, 2024, 99.0, "North", MONDAY, 9, 1, False),
    ("B", "S1", "Cranes", "Good", 80.0, 2021, 300.0, "North", SUNDAY, 4, 0, True),
    ("C", "S1", "Cranes", "Good", 100.0, 2020, 40.0, "South", LATER, 1, 1, True),
    ("D", "S2", "Cranes", "Good", 120.0, 2004, None, "South", LATER, 0, 0, True),
    ("E", "S2", "Cranes", "Good", 190.0, 2025, None, "South", None, 0, 0, False),
    ("F", "S2", "Scrap", "Poor", 0.0, None, -1.0, None, APRIL, -1, 1, False),
    ("G", "S2", "Scrap", "Poor", 0.0, 2005, -1.0, "", APRIL, 2, 0, False),
    ("H", "S9", "Rollers", None, 50.0, 2006, None, None, None, 8, 0, False),
]
SELLERS = [
    {"seller_id": "S1", "seller_type": "dealer", "verified": True},
    {"seller_id": "S2", "seller_type": "dealer", "verified": None},
]


def make_leaf_node(tree_no, node_no, value):
    return {
        "tree_no": tree_no,
        "node_no": node_no,
        "class_no": tree_no,
        "leaf_value": value,
    }


# A model that classifies prices up to 60 as underpriced and all others as fair.
TREES = [
    {
        "tree_no": 0,
        "node_no": 1,
        "class_no": 0,
        "feature": "log_asking_price",
        "threshold": log(61),
    },
    make_leaf_node(0, 2, 2.0),
    make_leaf_node(0, 3, 0.0),
    make_leaf_node(1, 1, 1.0),
]
# Sample standard deviations of crane prices (mean 100) and of engagement across all listings (mean 4).
CRANE_SPREAD = sqrt(17000 / 4)
ENGAGEMENT_SPREAD = sqrt(120 / 7)

EXPECTED_RESULTS = {
    "price_labels": [
        ("A", 100, 0.1, "underpriced", 0),
        ("B", 100, 0.8, "underpriced", 0),
        ("C", 100, 1.0, "fair_priced", 1),
        ("D", 100, 1.2, "fair_priced", 1),
        ("E", 100, 1.9, "overpriced", 2),
        ("F", 0, None, None, None),
        ("G", 0, None, None, None),
        ("H", None, None, None, None),
    ],
    "price_features": [
        ("A", 0.1, 0.1, 10, log(11), -90 / CRANE_SPREAD, 2, 0.2),
        ("B", 0.8, 0.8, 80 / 3, log(81), -20 / CRANE_SPREAD, 2, 1.6),
        ("C", 1.0, 1.0, 25, log(101), 0, 2, 2.0),
        ("D", 1.2, 1.2, 6, log(121), 20 / CRANE_SPREAD, 2, 2.4),
        ("E", 1.9, 1.9, 190, log(191), 90 / CRANE_SPREAD, 2, 3.8),
        ("F", None, None, None, 0, 0, 0, None),
        ("G", None, None, 0, 0, 0, 0, None),
        ("H", 1.0, None, 50 / 18, log(51), None, 1, 1.0),
    ],
    "lifecycle_features": [
        ("A", "0-3yr", 0, 98, 99, 0.99, log(100)),
        ("B", "0-3yr", 0, 92, 100, 3, log(301)),
        ("C", "4-7yr", 0, 84, 10, 0.4, log(41)),
        ("D", "18+yr", 1, 84, None, None, None),
        ("E", None, 0, None, None, None, None),
        ("F", None, 0, 0, None, None, None),
        ("G", "18+yr", 0, 0, -1 / 19, None, None),
        ("H", "13-18yr", 0, None, None, None, None),
    ],
    "engagement_features": [
        ("A", 12, 0.1, 0, 8 / ENGAGEMENT_SPREAD, log(10)),
        ("B", 4, 0, 0, 0, log(5)),
        ("C", 4, 0.5, 0, 0, log(2)),
        ("D", 0, 0, 0, -4 / ENGAGEMENT_SPREAD, 0),
        ("E", 0, 0, 0, -4 / ENGAGEMENT_SPREAD, 0),
        ("F", 2, None, None, -2 / ENGAGEMENT_SPREAD, None),
        ("G", 2, 0, 0, -2 / ENGAGEMENT_SPREAD, log(3)),
        ("H", 8, 0, 0, 4 / ENGAGEMENT_SPREAD, log(9)),
    ],
    "seller_features": [
        *((listing_id, 3, 190 / 3, 2 / 3, 0, 1) for listing_id in "ABC"),
        *((listing_id, 4, 77.5, 0.25, 1, 0) for listing_id in "DEFG"),
        ("H", 1, 50, 0, 0, 0),
    ],
    "market_features": [
        ("A", 5 / 8, 8, 2 / 6, "2020Q4", 1, 1),
        ("B", 5 / 8, 8, 2 / 6, "2021Q1", 2, 3),
        ("C", 5 / 8, 4 / 3, 3 / 6, "2021Q1", 2, 3),
        ("D", 5 / 8, 4 / 3, 3 / 6, "2021Q1", 1, 3),
        ("E", 5 / 8, 4 / 3, 3 / 6, None, 1, 1),
        ("F", 2 / 8, None, None, "2021Q2", 2, 2),
        ("G", 2 / 8, 2, 1 / 6, "2021Q2", 2, 2),
        ("H", 1 / 8, None, None, None, 1, 1),
    ],
    "impute_listing_gaps": [
        ("A", "Unknown", 2024, 99),
        ("B", "Unknown", 2021, 300),
        ("C", "Unknown", 2020, 40),
        ("D", "Unknown", 2004, 99),
        ("E", "Unknown", 2025, 99),
        ("F", "Unknown", 2005, -1),
        ("G", "Unknown", 2005, -1),
        ("H", "Unknown", 2006, 99),
    ],
    "category_stats": [
        ("Cranes", 1, 5, 100, 100, 0.6),
        ("Rollers", 3, 1, 50, 50, 0),
        ("Scrap", 2, 2, 0, 0, 0),
    ],
    "condition_price_boxes": [
        ("Good", 5, 0.6, 80, 100, 120, 80, 120, 2),
        ("Poor", 2, 0, 0, 0, 0, 0, 0, 0),
    ],
    "weekly_listing_trend": [
        ("Cranes", MONDAY, 2, 45, 0.5, 2),
        ("Cranes", LATER, 2, 110, 1, 2),
        ("Scrap", APRIL, 2, 0, 0, 2),
    ],
    "seasonal_price_pattern": [
        ("Cranes", 1, 3, 0.75, 1.0),
        ("Cranes", 12, 1, 0.25, 0.1),
        ("Scrap", 4, 2, 1, None),
    ],
    "verified_seller_conversion": [
        ("dealer", False, 1, 4, 0.25, 30, None),
        ("dealer", True, 1, 3, 2 / 3, 30, 8 / 3),
        ("unknown", False, 1, 1, 0, None, None),
    ],
    "region_expansion_priorities": [
        ("North", 2, 1, 0.5, 0.8, 2, 1),
        ("South", 3, 2, 2 / 3, 0.2, 1 / 3, 2),
    ],
    "value_picks": [("A", "Cranes", 10, 100, 0.1, 90, 1)],
    "overpriced_seller_alerts": [("S2", 3, 1, 90, "E", 1.9)],
}


def approx_rows(rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    listings = [
        dict(zip(LISTING_COLUMNS, row, strict=True), inquiries=0, days_on_market=30)
        for row in LISTINGS
    ]
    tables = {"listings": listings, "sellers": SELLERS, "price_trees": TREES}
    return markets.write(tables, tmp_path_factory.mktemp("worked"))


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_results(spark, market_dir, name):
    assert sorted(
        map(tuple, QUERIES[name](spark, market_dir).collect())
    ) == approx_rows(EXPECTED_RESULTS[name])


def test_saved_model_evaluation_reports_per_class_metrics(spark, market_dir):
    report = QUERIES["evaluate_saved_model"](spark, market_dir)
    actual = sorted(
        map(
            tuple,
            report.select("support", "precision", "recall", "f1", "roc_auc").collect(),
        )
    )
    overpriced = (1, 0, 0, 0, 11 / 14)
    underpriced = (2, 0.25, 0.5, 1 / 3, 0.5)
    fair = (5, 0.5, 0.4, 4 / 9, 11 / 30)
    assert actual[:3] == approx_rows([overpriced, underpriced, fair])
    assert actual[3][:4] == pytest.approx((8, 3 / 8, 3 / 8, 13 / 36))


def test_davies_bouldin_index_for_listings_differing_only_in_age(spark, tmp_path):
    # The ages form three segments: {0, 2}, {9, 11} and {18}. Their overall mean is 8 and population variance is 42.
    base_listing = dict(zip(LISTING_COLUMNS, LISTINGS[0], strict=True), inquiries=0)
    listings = [
        base_listing | {"listing_id": str(age), "year": 2024 - age}
        for age in (0, 2, 9, 11, 18)
    ]
    centres = dict(
        zip(markets.CENTRE_COLUMNS, (1.0, 10.0, 18.0, 500.0, 900.0), strict=True)
    )
    model = [
        {"feature": "age_years", "scaler_mean": 0.0, "scaler_scale": 1.0, **centres}
    ]
    data_dir = markets.write({"listings": listings, "segment_model": model}, tmp_path)
    actual = QUERIES["segment_davies_bouldin"](spark, data_dir).collect()
    score = (2 / 9 + 2 / 9 + 1 / 8) / 3
    expected = [
        (0, 2, 1 / sqrt(42), 1, 2 / 9, score),
        (1, 2, 1 / sqrt(42), 0, 2 / 9, score),
        (2, 1, 0, 1, 1 / 8, score),
    ]
    assert sorted(map(tuple, actual)) == approx_rows(expected)
