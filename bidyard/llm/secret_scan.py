"""Detect and redact passwords, keys and tokens. Regexes find candidates, and a random forest filters false positives.

Candidate extraction, feature computation, inference and redaction all use built-in Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode, struct, xxhash64

from bidyard.functions.formulas import with_expressions, aliased_columns
from bidyard.llm.corpus import DOC_KEY, let
from bidyard.llm.forest import fit_forest
from bidyard.llm.secret_candidates import (
    CANDIDATE_PATTERN,
    DICTIONARY,
    extract_candidates,
    features,
    replace_candidates,
)
from bidyard.llm.storage import keep
from bidyard.operators.joins import Lookup
from bidyard.operators.ranking import running_sum

MAX_FIT_ROWS = 200_000
MIN_PROBABILITY = 0.5
REDACTED = "[REDACTED]"
_CANDIDATE_PARTS = ("value", "before", "after")
_CONTEXT_COLUMNS = (*_CANDIDATE_PARTS, "path")


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest, storable as text: a SQL expression for the ``probability`` a candidate is a secret."""

    probability: str


def train_forest(
    findings: DataFrame,
    dictionary: Iterable[str] = DICTIONARY,
    max_fit_rows: int = MAX_FIT_ROWS,
    seed: int = 0,
) -> SecretForest:
    """Train on labelled ``findings`` with ``value``, ``before`` and ``after`` context, ``path`` and ``is_secret``.

    Samples at most ``max_fit_rows`` distinct findings by hash. Null strings are treated as empty, and unlabelled
    findings are dropped. Raises an error if either the positive or the negative class is missing.
    """
    columns = aliased_columns(
        **{name: f"coalesce({name}, '')" for name in _CONTEXT_COLUMNS}
    )
    deduplicated = (
        findings.filter("is_secret IS NOT NULL")
        .select(*columns, "is_secret")
        .distinct()
    )
    sampled = deduplicated.orderBy(xxhash64(*deduplicated.columns, lit(seed))).limit(
        max_fit_rows
    )
    return SecretForest(fit_forest(sampled, features(dictionary), "is_secret", seed))


def find_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path_expr: str = "source",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return one scored row per candidate. The SQL expression ``path_expr`` gives a document's file path or source.

    Returns ``doc_id``, ``start`` (zero-based) and ``length`` in code points, ``probability``, ``is_secret`` and
    ``doc_key``. Candidate values are never included, so the result is safe to store and display.

    Null or empty text has no candidates; long text is not truncated. Null paths are treated as empty. The
    ``min_probability`` threshold is inclusive. Rows with the same id, text and path are deduplicated, and null or
    duplicate ids are preserved. Empty input returns no rows.
    """
    texts = documents.select(
        *aliased_columns(doc_key=_key(path_expr), text="text")
    ).filter(f"text RLIKE {CANDIDATE_PATTERN}")
    exploded = texts.select(
        "doc_key",
        posexplode(expr(extract_candidates("text"))).alias("place", "candidate"),
    )
    candidates = exploded.select("doc_key", "place", "doc_key.path", "candidate.*")
    score_columns = aliased_columns(
        length="length(value)", probability=forest.probability
    )
    scored = candidates.select("doc_key", "place", "gap", *score_columns)
    start = running_sum("gap + length", ["doc_key"], ["place"]) - col("length")
    prediction = aliased_columns(is_secret=f"probability >= {min_probability}")
    columns = [
        "doc_key.document.doc_id",
        start.alias("start"),
        "length",
        "probability",
        *prediction,
        "doc_key",
    ]
    return keep(scored.distinct().select(*columns))


def scan_documents(
    documents: DataFrame,
    forest: SecretForest,
    path_expr: str = "source",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each original document as ``row``, with its ``n_candidates``, ``n_secrets`` and ``redacted_text``.

    Each secret that ``find_secrets`` would report is replaced with ``[REDACTED]``. Other text is unchanged, and null
    text stays null. Rows are processed in a single pass without a shuffle, so streaming DataFrames are supported.
    """
    rows = documents.select(
        struct("*").alias("row"), *aliased_columns(path=_path_or_empty(path_expr))
    )
    is_secret_expr = f"{forest.probability} >= {min_probability}"
    for field in _CANDIDATE_PARTS:
        is_secret_expr = let(field, f"candidate.{field}", is_secret_expr)
    flags_expr = (
        f"transform({extract_candidates('row.text')}, candidate -> {is_secret_expr})"
    )
    columns = aliased_columns(
        n_candidates="bigint(size(flags))",
        n_secrets="bigint(size(array_remove(flags, false)))",
        redacted_text=f"IF(array_contains(flags, true), {replace_candidates('row.text', 'flags', REDACTED)}, row.text)",
    )
    return with_expressions(
        rows, flags=f"IF(row.text RLIKE {CANDIDATE_PATTERN}, {flags_expr}, array())"
    ).select("row", *columns)


def _key(path_expr: str) -> str:
    return f"named_struct('document', {DOC_KEY}, 'path', {_path_or_empty(path_expr)})"


def _path_or_empty(path_expr: str) -> str:
    return f"coalesce(string({path_expr}), '')"
