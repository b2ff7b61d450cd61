"""Entry points of the form ``query(spark, data_dir)`` that apply one operator to a whole table.

Most return a checksum of each text, chunk or file instead of its contents, which makes runs easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.functions.formulas import with_expressions, aliased_columns
from bidyard.llm.chat_windows import format_conversations
from bidyard.llm.decontamination import flag_documents
from bidyard.llm.jaccard_join import group_similar
from bidyard.llm.packing import chunk_documents, pack
from bidyard.llm.quality import METRIC_COLUMNS, evaluate_documents
from bidyard.llm.resharding import ROW_SIZE, Shards, reshard
from bidyard.llm.secret_examples import generate_synthetic_findings
from bidyard.llm.secret_scan import scan_documents, train_forest
from bidyard.llm.substring_dedup import remove_repeats
from bidyard.llm.token_counts import count_tokens
from bidyard.llm.tokenizing import default_tokenizer
from bidyard.llm.url_filters import filter_urls, create_url_rules
from bidyard.runtime import resolve_output_dir
from bidyard.sources.tables import read_input

CONTEXT_TOKENS = 2048
SHARDS = 40
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context length."""
    counts = count_tokens(
        read_input(spark, data_dir, "documents"), tokenizer or default_tokenizer()
    )
    return with_expressions(counts, over_limit=f"n_tokens > {CONTEXT_TOKENS}")


def chat_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations into windows of at most 2,048 tokens, with the spans that contribute to the loss."""
    return format_conversations(read_input(spark, data_dir, "conversations"))


def resharded_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reshard the documents table into 40 shards of nearly equal size and return each row's shard assignment."""
    source_shards = Shards.of_files(read_input(spark, data_dir, "documents"))
    resharded = reshard(
        source_shards, SHARDS, resolve_output_dir(spark, out_dir)
    ).read()
    summary_columns = aliased_columns(
        size=ROW_SIZE, text_crc32="crc32(coalesce(row.text, ''))", law="'bytes'"
    )
    return resharded.select(
        "row.doc_id",
        *summary_columns,
        "shard",
        "slot",
        *aliased_columns(grown_shard="int(NULL)"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document; return counts and a hash of the kept text."""
    deduplicated = remove_repeats(read_input(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        *aliased_columns(kept_sha256="sha2(kept_text, 256)"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with three-word shingle Jaccard similarity >= 0.9."""
    groups = group_similar(
        read_input(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_rows")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    chunks = chunk_documents(
        read_input(spark, data_dir, "documents"), tokenizer or default_tokenizer()
    )
    return pack(with_expressions(chunks, ids_crc32="crc32(ids)").drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether the document and its source pass the rules."""
    evaluated = evaluate_documents(read_input(spark, data_dir, "documents"))
    reason_columns = [
        *aliased_columns(broken_rules="array_join(broken, ',')"),
        "host",
        "host_failure_rate",
        "host_blocked",
    ]
    return evaluated.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", *reason_columns
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the closest matching benchmark item."""
    return flag_documents(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, either by a rule on its own URL or as an alias of another page."""
    return filter_urls(
        read_input(spark, data_dir, "pages"), create_url_rules(spark, URL_RULES)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates and secrets per document using a random forest trained on synthetic findings."""
    scanned = scan_documents(
        read_input(spark, data_dir, "documents"),
        train_forest(generate_synthetic_findings(spark)),
    )
    summary_columns = aliased_columns(
        has_secret="n_secrets > 0",
        redacted_sha256="sha2(coalesce(redacted_text, ''), 256)",
    )
    return scanned.select("row.doc_id", "n_candidates", "n_secrets", *summary_columns)
