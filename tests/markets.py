"""Small marketplace datasets for tests. All values, including the malformed text, are synthetic."""

import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from bidyard.plans.feature_catalog import PRICE_MODEL_FEATURES, SEGMENT_FEATURES
from bidyard.sources.schemas import FEED_LINE_SCHEMA, LISTING_SCHEMA, SELLER_SCHEMA

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "features": pa.struct(dict.fromkeys(PRICE_MODEL_FEATURES, pa.float64())),
}
PROBABILITY_COLUMNS = ("prob_underpriced", "prob_fair_priced", "prob_overpriced")
CENTRE_COLUMNS = [f"centre_{k}" for k in range(5)]
UPLOAD_SCHEMA = {"line_no": "bigint", "file_name": "string", "line": "string"}
TABLE_SCHEMAS = {
    "listings": LISTING_SCHEMA,
    "sellers": SELLER_SCHEMA,
    "raw_listings": {**FEED_LINE_SCHEMA, "received_at": "timestamp"},
    "listing_csv": UPLOAD_SCHEMA,
    "seller_csv": UPLOAD_SCHEMA,
    "score_log": {
        "score_id": "bigint",
        "listing_id": "string",
        "model_name": "string",
        **dict.fromkeys(PROBABILITY_COLUMNS, "double"),
    },
    "lookup_requests": {
        "request_id": "bigint",
        "endpoint": "string",
        "listing_id": "string",
    },
    "score_requests": {"request_id": "bigint", "features": "features"},
    "segment_model": {
        "feature": "string",
        **dict.fromkeys(["scaler_mean", "scaler_scale", *CENTRE_COLUMNS], "double"),
    },
    "price_trees": {
        "tree_no": "bigint",
        "node_no": "bigint",
        "class_no": "int",
        "feature": "string",
        "threshold": "double",
        "leaf_value": "double",
    },
}

LISTING_COLUMN_VALUES = {
    "seller_id": ["S1"] * 4 + ["S2", "S3", "S4", "S5", "s1", "S1 ", "", "S9"],
    "category": ["Cranes"] * 4 + ["Dozers", "Dozers", "cranes", "Élévateurs", ""],
    "make": [
        "Arvo",
        "Arvo",
        "Brill",
        "Brill",
        "arvo",
        "",
        "𝒵ed",
        "ｚed",
        "Arvo " + "notes " * 500,
        None,
        None,
    ],
    "year": [1900, 2004, 2004, 2012, 2012, 2021, 2024, 2025, None],
    "condition": ["Poor", "Fair", "Good", "Good", "Excellent", "good", "", None],
    "hours_used": [
        -1.0,
        0.0,
        120.5,
        900.0,
        900.0,
        4200.0,
        30000.0,
        65535.0,
        None,
        None,
    ],
    "asking_price": [
        -5.0,
        0.0,
        1.0,
        8000.0,
        10000.0,
        10000.0,
        10000.0,
        12000.0,
        30000.0,
        75250.5,
        1000001.0,
    ],
    "region": ["North", "North", "South", "north", "", "Unknown", None],
    "list_date": [
        date(2020, 12, 27),
        date(2020, 12, 28),
        date(2021, 1, 3),
        date(2021, 1, 11),
        date(2023, 7, 1),
        None,
    ],
    "views": [-1, 0, 3, 10, 10, 45, 800],
    "bids": [-2, 0, 0, 1, 4, 30],
    "inquiries": [0, 0, 1, 2, 9],
    "sold": [True, False, False],
    "days_on_market": [-3, 0, 14, 15, 60, 365, 366, None],
    "final_price": [0.0, 7500.0, 21000.0, None, None],
}
EDGE_CASE_NUMBERS = [
    "3.7",
    "-3.7",
    "+18",
    ".5",
    "4.2E4",
    " 12 ",
    "\t12",
    "1e999",
    "99999999999",
]
INVALID_NUMBERS = ["$900", "48,500", "NaN", "inf"]
EDGE_CASE_RAW_VALUES = {
    **{
        name: EDGE_CASE_NUMBERS + INVALID_NUMBERS
        for name, dtype in LISTING_SCHEMA.items()
        if dtype in ("int", "double")
    },
    "category": [" CRANES\t", " dozers", "skid-steer o'loaders", "  "],
    "region": ["north-QUILLON", "CÔTE", "4torq"],
    "list_date": ["2022-02-30", "2022-1-5", " 2022-03-04 ", "2022-03-04T10:00", "soon"],
    "sold": ["yes", "2", "1.0"],
}
MALFORMED_LINES = [
    "",
    "\r",
    "a remark",
    "L1;S1;Cranes",
    'L1,S1,"unclosed',
    ",,,,,",
    'S1,dea"ler,1,2,3,True',
    "," * 15,
]


def make_edge_case_market(size=160, seed=7):
    """Generate edge-case rows for all ten input tables, keyed by table name."""
    rng = random.Random(seed)
    listings = [_make_listing(rng, f"L{i}") for i in range(size)]
    listings += [
        _make_listing(
            rng, "alone", category="Rollers", make=None, year=None, hours_used=None
        ),
        _make_listing(
            rng,
            "free-1",
            category="Scrap",
            asking_price=0.0,
            condition="Poor",
            hours_used=-1.0,
        ),
        _make_listing(
            rng,
            "free-2",
            category="Scrap",
            asking_price=0.0,
            condition="Poor",
            hours_used=-1.0,
        ),
        _make_listing(rng, "", bids=2**31 - 1),
    ]
    ids = [row["listing_id"] for row in listings]
    feed_ids = [
        *ids[:20],
        *(f"N{i}" for i in range(size)),
        *["stuck"] * (size // 2),
        "l1",
        "L1 ",
        "",
        None,
    ]
    feed = [
        {
            "line_no": 3 * i,
            **_make_raw_listing(rng, rng.choice(feed_ids)),
            "received_at": datetime(2024, 1, 1),
        }
        for i in range(2 * size)
    ]
    rng.shuffle(feed)
    sellers = [
        ("S1", "dealer", 3.5, 40, 4.5, True),
        ("S2", "dealer", None, None, 3.0, False),
        ("S3", "broker", 12.0, 1, None, None),
        ("S4", "builder", 0.5, 7, 2.25, True),
        ("S6", "idle", 30.0, 0, 5.0, True),
    ]
    seller_lines = [
        "S1,dealer,4,41,4.4,TRUE",
        'S1,"fleet, ""big""",x,3.9,, false \r',
        "S7,broker,1,2,3,maybe",
        "S2,,1,2,3,True",
    ]
    return {
        "listings": listings,
        "sellers": [dict(zip(SELLER_SCHEMA, row, strict=True)) for row in sellers],
        "raw_listings": feed,
        "listing_csv": _make_upload_rows(
            [
                ",".join(LISTING_SCHEMA),
                *(format_csv_line(row, LISTING_SCHEMA) for row in feed[:60]),
                *MALFORMED_LINES,
            ]
        ),
        "seller_csv": _make_upload_rows(
            [",".join(SELLER_SCHEMA) + "\r", *seller_lines, *MALFORMED_LINES]
        ),
        "score_log": _add_duplicates_and_shuffle(
            rng, _make_scores(rng, [*ids[:60], "gone"])
        ),
        "lookup_requests": _add_duplicates_and_shuffle(
            rng, _make_lookup_requests(rng, [*ids[40:80], *["L1"] * 20, "l1", "", None])
        ),
        "score_requests": _add_duplicates_and_shuffle(rng, _make_score_requests(rng)),
        "segment_model": _make_segment_model(rng),
        "price_trees": _make_trees(rng),
    }


def make_empty_market():
    """Return the edge-case dataset with every table empty except the saved models."""
    return {
        name: rows if name in ("segment_model", "price_trees") else []
        for name, rows in make_edge_case_market().items()
    }


def table(name, rows):
    """Convert rows to an Arrow table using the schema of the named input table."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        ),
    )


def write(market, data_dir):
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in market.items():
        pq.write_table(table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def format_csv_line(row, columns):
    """Format a row as a CSV line, quoting only fields that contain commas or quotes."""
    fields = ["" if row[name] is None else str(row[name]) for name in columns]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"') else field
        for field in fields
    )


def _make_listing(rng, listing_id, **overrides):
    return {
        "listing_id": listing_id,
        **{name: rng.choice(values) for name, values in LISTING_COLUMN_VALUES.items()},
        **overrides,
    }


def _make_raw_listing(rng, listing_id):
    listing = _make_listing(rng, listing_id, sold=rng.choice([0, 0, 1]))
    fields = {
        name: None if value is None else str(value) for name, value in listing.items()
    }
    for name in LISTING_COLUMN_VALUES:
        if rng.random() < 0.12:
            fields[name] = rng.choice([None, *EDGE_CASE_RAW_VALUES.get(name, [])])
    return fields


def _make_upload_rows(lines):
    return [
        {"line_no": 2 * i, "file_name": "upload.csv", "line": line}
        for i, line in enumerate(lines)
    ]


def _add_duplicates_and_shuffle(rng, rows):
    return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))


def _make_scores(rng, ids):
    probabilities = [0.0, 0.1, 0.3, 0.3, 0.45, 0.7, 1.0, 1.5, -0.1, None]
    scores = [
        {
            "score_id": i,
            "listing_id": rng.choice(ids),
            "model_name": rng.choice(["linear", "trees"]),
            **{name: rng.choice(probabilities) for name in PROBABILITY_COLUMNS},
        }
        for i in range(200)
    ]
    return [
        *scores,
        {
            "score_id": 900,
            "listing_id": "L2",
            "model_name": "once",
            **dict.fromkeys(PROBABILITY_COLUMNS, 1.0),
        },
    ]


def _make_lookup_requests(rng, ids):
    endpoints = ["segment", "segment", "price-score", "price-score", "Segment", None]
    return [
        {
            "request_id": i,
            "endpoint": rng.choice(endpoints),
            "listing_id": rng.choice(ids),
        }
        for i in range(150)
    ]


def _make_score_requests(rng):
    payloads = [
        {
            name: rng.choice([None, -1.0, 0.0, 1.0, 5.0, 20.0])
            for name in PRICE_MODEL_FEATURES
        }
        for _ in range(30)
    ]
    return [
        {"request_id": i, "features": features}
        for i, features in enumerate([*payloads, None])
    ]


def _make_segment_model(rng):
    """Build a segment model with one missing feature, one unknown feature and one zero scale."""
    scales = {
        "condition_score": 0.0,
        "total_engagement": 1e10,
        "region_demand_proxy": 1e9,
        "age_years": 30.0,
    }
    scales |= {
        "seller_listing_count": 50.0,
        "log_asking_price": 9.0,
        "log_hours_used": 7.0,
    }
    return [
        {
            "feature": name,
            "scaler_mean": 1.0,
            "scaler_scale": scales.get(name, 3.0),
            **{centre: rng.uniform(-0.5, 0.5) for centre in CENTRE_COLUMNS},
        }
        for name in [*SEGMENT_FEATURES[:-1], "colour"]
    ]


def _make_trees(rng):
    """Build unbalanced trees with missing nodes, null thresholds and leaves, and an unknown feature and class."""
    nodes = []
    for tree_no in range(12):
        for node_no in range(1, 16):
            is_split = node_no < 8 and rng.random() < 0.85
            split = (
                rng.choice([*PRICE_MODEL_FEATURES, "colour"]),
                rng.choice([0.0, 1.0, 5.0, 9.0, None]),
                None,
            )
            leaf = (None, None, rng.uniform(-1, 1) if rng.random() < 0.9 else None)
            if rng.random() < 0.93:
                nodes.append(
                    (tree_no, node_no, tree_no % 4, *(split if is_split else leaf))
                )
    return [
        dict(zip(TABLE_SCHEMAS["price_trees"], node, strict=True)) for node in nodes
    ]
