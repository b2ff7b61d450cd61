"""DuckDB reference SQL for the queries on saved and logged price models."""

from __future__ import annotations

from bidyard.plans.feature_catalog import PRICE_MODEL_FEATURES
from bidyard.queries.features_sql import LABELLED_LISTINGS, PRICE_MODEL_MATRIX

CLASS_NAMES = "['underpriced', 'fair_priced', 'overpriced']"

COMPLETE_SCORES = """
    SELECT *, [prob_underpriced, prob_fair_priced, prob_overpriced] AS chances,
        list_position(chances, list_max(chances)) - 1 AS predicted
    FROM score_log WHERE prob_underpriced + prob_fair_priced + prob_overpriced IS NOT NULL"""


def score_trees_sql(matrix_sql: str, key: str, suffix: str) -> str:
    """Build a recursive CTE that scores each row of ``matrix_sql``, traversing all trees one level per iteration."""
    margins = ", ".join(
        f"coalesce(sum(leaf_value ORDER BY tree_no) FILTER (class_no = {k}), 0)"
        for k in range(3)
    )
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED ({matrix_sql}),
    cells AS MATERIALIZED (UNPIVOT inputs ON {", ".join(PRICE_MODEL_FEATURES)} INTO NAME feature VALUE x),
    walk AS (
        SELECT {key}, unnest((SELECT list(DISTINCT tree_no) FROM price_trees)) AS tree_no, 1::BIGINT AS node_no
        FROM inputs
        UNION ALL
        SELECT {key}, tree_no, 2 * node_no + CASE WHEN coalesce(x, 0) <= threshold THEN 0 ELSE 1 END
        FROM walk JOIN price_trees USING (tree_no, node_no) LEFT JOIN cells USING ({key}, feature)
        WHERE feature IS NOT NULL),
    summed AS (
        SELECT {key}, [{margins}] AS margins
        FROM walk LEFT JOIN (SELECT * FROM price_trees WHERE feature IS NULL) USING (tree_no, node_no) GROUP BY {key}),
    weighed AS (
        SELECT {key}, list_position(margins, list_max(margins)) - 1 AS best,
            list_transform(margins, lambda margin: exp(margin - list_max(margins))) AS odds
        FROM summed)
    SELECT {key}, {CLASS_NAMES}[best + 1] AS price_label{suffix}, best AS price_label_enc{suffix},
        round(odds[1] / list_sum(odds), 4) AS prob_underpriced, round(odds[2] / list_sum(odds), 4) AS prob_fair_priced,
        round(odds[3] / list_sum(odds), 4) AS prob_overpriced, round(100 * odds[2] / list_sum(odds), 1) AS price_score
    FROM weighed"""


SCORE_LISTINGS_SAVED_MODEL = score_trees_sql(PRICE_MODEL_MATRIX, "listing_id", "_pred")

SCORE_PRICE_REQUESTS = score_trees_sql(
    "SELECT DISTINCT request_id, features.* FROM score_requests", "request_id", ""
)

TOP_MODEL_FEATURES = f"""
    SELECT row_number() OVER (ORDER BY count(node_no) DESC, place)::INTEGER AS rank, feature,
        count(node_no) AS importance
    FROM (SELECT unnest({list(PRICE_MODEL_FEATURES)}) AS feature, unnest(range(22)) AS place)
    LEFT JOIN price_trees USING (feature) GROUP BY feature, place ORDER BY rank LIMIT 15"""

RULE_BASED_PRICE_SCORES = f"""
    SELECT listing_id, coalesce(class_name, 'fair_priced') AS price_label_pred,
        coalesce(class_no, 1) AS price_label_enc_pred,
        if(price_label_enc_pred = 0, 0.7895, 0.1053)::DOUBLE AS prob_underpriced,
        if(price_label_enc_pred = 1, 0.7895, 0.1053)::DOUBLE AS prob_fair_priced,
        if(price_label_enc_pred = 2, 0.7895, 0.1053)::DOUBLE AS prob_overpriced,
        if(price_label_enc_pred = 1, 78.9, 10.5)::DOUBLE AS price_score
    FROM ({LABELLED_LISTINGS})"""

_LABELLED_SCORES = f"""
    SELECT model_name, chances, predicted, coalesce(class_no, 1) AS truth
    FROM ({COMPLETE_SCORES}) JOIN ({LABELLED_LISTINGS}) USING (listing_id)
    QUALIFY row_number() OVER (PARTITION BY model_name, listing_id ORDER BY score_id DESC) = 1"""


def _unnest_classes_sql(labelled_scores_sql: str) -> str:
    return f"SELECT *, unnest([0, 1, 2]) AS class_no, unnest(chances) AS chance FROM ({labelled_scores_sql})"


def _class_metrics_sql(labelled_scores_sql: str) -> str:
    return f"""
    SELECT model_name, class_no, count(*) FILTER (truth = class_no) AS support,
        count(*) FILTER (truth = class_no AND predicted = class_no) AS hits,
        coalesce(hits / nullif(count(*) FILTER (predicted = class_no), 0), 0) AS "precision",
        coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        (sum(mid_rank) FILTER (truth = class_no) - support * (support + 1) / 2)
            / nullif(support * (count(*) - support), 0) AS area
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank FROM ({_unnest_classes_sql(labelled_scores_sql)})
        WINDOW rising AS (PARTITION BY model_name, class_no ORDER BY chance))
    GROUP BY model_name, class_no"""


COMPARE_LOGGED_MODELS = f"""
    SELECT model_name, sum(support)::BIGINT AS scored_count, sum(hits) / sum(support) AS accuracy,
        avg("precision") AS "precision", avg(recall) AS recall, avg(f1) AS f1_macro,
        CASE WHEN min(support) > 0 THEN avg(area) END AS roc_auc,
        row_number() OVER (ORDER BY avg(f1) DESC, model_name) = 1 AS is_best
    FROM ({_class_metrics_sql(_LABELLED_SCORES)}) GROUP BY model_name"""


def _class_report_sql(labelled_scores_sql: str) -> str:
    return f"""
    WITH classes AS ({_class_metrics_sql(labelled_scores_sql)})
    SELECT model_name, {CLASS_NAMES}[class_no + 1] AS class_name, support, "precision", recall, f1, area AS roc_auc
    FROM classes
    UNION ALL
    SELECT model_name, 'weighted', sum(support)::BIGINT, sum(support * "precision") / sum(support),
        sum(support * recall) / sum(support), sum(support * f1) / sum(support), NULL
    FROM classes GROUP BY model_name"""


PER_CLASS_REPORT = _class_report_sql(_LABELLED_SCORES)

_SAVED_MODEL_LABELLED_SCORES = f"""
    SELECT 'saved' AS model_name, [prob_underpriced, prob_fair_priced, prob_overpriced] AS chances,
        price_label_enc_pred AS predicted, coalesce(class_no, 1) AS truth
    FROM ({SCORE_LISTINGS_SAVED_MODEL}) JOIN ({LABELLED_LISTINGS}) USING (listing_id)"""

EVALUATE_SAVED_MODEL = f"SELECT * EXCLUDE (model_name) FROM ({_class_report_sql(_SAVED_MODEL_LABELLED_SCORES)})"

CONFUSION_MATRIX = f"""
    SELECT model_name, (cell // 3)::INTEGER AS true_class, (cell % 3)::INTEGER AS predicted_class,
        count(*) FILTER (3 * truth + predicted = cell) AS listing_count
    FROM (SELECT *, unnest(range(9)) AS cell FROM ({_LABELLED_SCORES})) GROUP BY model_name, cell"""

RELIABILITY_TABLE = f"""
    SELECT model_name, class_no, bin::INTEGER AS bin, count(*) FILTER (own_bin = bin) AS listing_count,
        avg(chance) FILTER (own_bin = bin) AS mean_probability,
        coalesce(avg((truth = class_no)::INTEGER) FILTER (own_bin = bin), 0) AS fraction_positive
    FROM (SELECT *, floor(10 * chance) AS own_bin, unnest(range(10)) AS bin FROM ({_unnest_classes_sql(_LABELLED_SCORES)}))
    GROUP BY model_name, class_no, bin"""
