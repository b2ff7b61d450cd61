"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are published as Parquet and read back, so a failure
loses at most one stage of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from bidyard.llm.decontamination import drop_contaminated
from bidyard.llm.jaccard_join import drop_near_duplicates
from bidyard.llm.packing import chunk_documents, pack
from bidyard.llm.quality import filter_by_quality
from bidyard.llm.secret_examples import generate_synthetic_findings
from bidyard.llm.secret_scan import scan_documents, train_forest
from bidyard.llm.tokenizing import default_tokenizer
from bidyard.runtime import resolve_output_dir
from bidyard.sources.tables import publish, read_input


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and all documents from sources where most fail."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark table."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the affected documents. No documents are dropped."""
    scanned = scan_documents(docs, train_forest(generate_synthetic_findings(spark)))
    text = col("redacted_text")
    n_chars = when(col("n_secrets") > 0, length(text)).otherwise(col("row.n_chars"))
    redacted = col("row").withField("text", text).withField("n_chars", n_chars)
    return scanned.select(redacted.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks with their token ids into 4,096-token sequences."""
    return pack(
        chunk_documents(docs, default_tokenizer()).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, publish each output under ``out_dir``, and return the final one."""
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
