"""Filter documents with heuristic quality rules, and block hosts where most documents fail them.

Each host's failure rate is smoothed towards the corpus rate using a beta prior fitted across all hosts. This keeps a
couple of bad pages from blocking a small host, while large hosts stay close to their observed rate. Uses only
built-in Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from bidyard.functions.formulas import with_expressions, literal, aliased_columns
from bidyard.llm.corpus import (
    DOC_KEY,
    TEXT,
    WORD_PATTERN,
    let,
    exclude_documents,
    words_of,
)
from bidyard.llm.storage import keep, with_row_id
from bidyard.operators.joins import Lookup, join_lookups

SYMBOL_PATTERN = "[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the smoothed failure rate above which a host is blocked."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5
    # Lower and upper bounds on the prior's effective sample size, in documents.
    prior_weight: tuple[float, float] = (10.0, 1000.0)


DEFAULT_RULES = QualityRules()


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, expressed as pseudo-counts of failures and documents."""

    failures: float
    documents: float


def evaluate_documents(
    documents: DataFrame, host_expr: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the quality rules for each row, deriving its host from the SQL expression ``host_expr``.

    Returns the columns of ``measure_documents`` plus ``host_failure_rate``, ``host_blocked`` and ``kept``. A document
    is kept if it passes every rule and its host is not blocked.

    Null or empty text has no words and fails; long text is not truncated. Documents without a host skip the host
    check. Duplicate rows and rows with null or duplicate ids are each evaluated and counted towards their host.
    Values exactly at a threshold pass. Empty input returns no rows.
    """
    metrics = keep(
        with_row_id(measure_documents(documents, host_expr, rules), "row_no")
    )
    host_stats = evaluate_hosts(metrics, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    joined = join_lookups(
        metrics, Lookup.store(host_stats, ["host"]), row_id="row_no"
    ).drop("row_no")
    return with_expressions(
        joined,
        host_blocked="host_blocked IS TRUE",
        kept="size(broken) = 0 AND host_blocked IS NOT TRUE",
    )


def filter_by_quality(
    documents: DataFrame, host_expr: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, preserving all input columns."""
    rejected = evaluate_documents(documents, host_expr, rules).filter("NOT kept")
    rejected_keys = rejected.select(
        *aliased_columns(doc_key="named_struct('document', doc_key, 'host', host)")
    )
    return exclude_documents(
        documents,
        rejected_keys,
        f"named_struct('document', {DOC_KEY}, 'host', {_normalise_host(host_expr)})",
    )


def measure_documents(
    documents: DataFrame, host_expr: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute quality metrics and rule violations for each document.

    Returns ``doc_id``, the metric columns, ``base_failed``, ``broken`` (failed rule names), ``host`` and ``doc_key``.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts lines that contain a word and duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by repeated n-grams, including the first occurrence.
    ``base_failed`` flags documents with too few words or too many repeated words.
    """
    texts = documents.select(
        "doc_id",
        *aliased_columns(doc_key=DOC_KEY, host=_normalise_host(host_expr), text=TEXT),
    )
    lines_expr = (
        f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})"
    )
    tokenized = with_expressions(texts, words=words_of("text"), lines=lines_expr)
    metrics = with_expressions(
        tokenized,
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols=f"bigint(regexp_count(text, {literal(SYMBOL_PATTERN)}))",
        n_lines="size(lines)",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=_count_repeated_words("words", rules.repeat_window),
    )
    min_length, max_length = map(literal, rules.mean_word_length)
    failure_conditions = {
        "few_words": f"n_words < {rules.min_words}",
        "repeated_words": f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        "symbols": f"n_symbols > {literal(rules.max_symbols_per_word)} * n_words",
        "repeated_lines": f"n_dup_lines > {literal(rules.max_dup_line_share)} * n_lines",
        "word_length": f"word_chars NOT BETWEEN {min_length} * n_words AND {max_length} * n_words",
    }
    failed_rules_sql = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in failure_conditions.items()
    )
    failure_columns = aliased_columns(
        base_failed=f"{failure_conditions['few_words']} OR {failure_conditions['repeated_words']}",
        broken=f"array_compact(array({failed_rules_sql}))",
    )
    return metrics.select(
        "doc_id", *METRIC_COLUMNS, *failure_columns, "host", "doc_key"
    )


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``documents``, ``failures``, the smoothed ``host_failure_rate`` and ``host_blocked`` per ``host``."""
    aggregations = aliased_columns(
        documents="count(*)", failures="count_if(size(broken) > 0)"
    )
    host_counts = keep(
        metrics.filter("host IS NOT NULL").groupBy("host").agg(*aggregations)
    )
    prior = fit_prior(host_counts, rules.prior_weight)
    rate_expr = f"(failures + {literal(prior.failures)}) / (documents + {literal(prior.documents)})"
    return with_expressions(
        host_counts,
        host_failure_rate=rate_expr,
        host_blocked=f"{rate_expr} > {literal(rules.max_host_failure_rate)}",
    )


def fit_prior(host_counts: DataFrame, weight_bounds: tuple[float, float]) -> BetaPrior:
    """Fit a beta-binomial model by the method of moments. More overdispersion across hosts gives a weaker prior."""
    aggregations = aliased_columns(
        hosts="count(*)",
        documents="sum(documents)",
        failures="sum(failures)",
        squared_sizes="sum(pow(documents, 2))",
        squared_rates="sum(pow(failures, 2) / documents)",
    )
    stats = host_counts.agg(*aggregations).first()
    min_weight, max_weight = weight_bounds
    if not stats.hosts:
        return BetaPrior(0.0, max_weight)
    mean = stats.failures / stats.documents
    variance = mean * (1 - mean)
    excess_variation = (
        stats.squared_rates - mean * stats.failures - variance * (stats.hosts - 1)
    )
    max_excess = variance * (
        stats.documents - stats.squared_sizes / stats.documents - (stats.hosts - 1)
    )
    weight = (
        min(max(max_excess / excess_variation - 1, min_weight), max_weight)
        if excess_variation > 0
        else max_weight
    )
    return BetaPrior(mean * weight, weight)


def _normalise_host(host_expr: str) -> str:
    return f"nullif(lower(string({host_expr})), '')"


def _count_repeated_words(words_expr: str, ngram_size: int) -> str:
    """Build a SQL expression that counts the words covered by repeated n-grams.

    N-grams are compared by 64-bit hash, and sorted only for the few texts that contain duplicates.
    """
    starts = f"slice(hashes, 1, greatest(size(hashes) - {ngram_size - 1}, 0))"
    ngram_hashes = f"transform({starts}, (ignored, start) -> xxhash64(slice(hashes, start + 1, {ngram_size})))"
    sorted_ngrams = "sort_array(transform(windows, (hash, start) -> named_struct('hash', hash, 'start', start)))"
    adjacent_hashes = "get(in_order, place - 1).hash, get(in_order, place + 1).hash"
    duplicates = f"filter(in_order, (one, place) -> one.hash IN ({adjacent_hashes}))"
    new_word_counts = f"transform(repeats, (start, place) -> least({ngram_size}, start - get(repeats, place - 1)))"
    covered_count = f"aggregate({new_word_counts}, 0L, (total, more) -> total + more)"
    count_expr = let(
        "in_order",
        sorted_ngrams,
        let("repeats", f"sort_array({duplicates}.start)", covered_count),
    )
    count_or_zero = (
        f"IF(size(array_distinct(windows)) = size(windows), 0L, {count_expr})"
    )
    return let(
        "hashes",
        f"transform({words_expr}, word -> xxhash64(word))",
        let("windows", ngram_hashes, count_or_zero),
    )
