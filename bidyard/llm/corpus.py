"""Document helpers shared by the operators: word splitting, sort order, join keys and filtering by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from bidyard.functions.formulas import literal, aliased_columns
from bidyard.llm.sieve import bloom_prefilter
from bidyard.operators.joins import Lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT = "coalesce(text, '')"
# Ids may be duplicated or null, so the key combines the id with a hash of the text. Unlike a plain column, a
# struct join key still matches when one of its fields is null.
DOC_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"
# Sort key that orders documents by id, nulls last.
DOC_ORDER = f"coalesce(bigint(doc_id), {2**63 - 1}L)"
TEXT_DIGEST = f"unhex(sha2({TEXT}, 256))"


def words_of(text: str) -> str:
    """Return a SQL expression that splits ``text`` into words on ASCII whitespace."""
    return f"regexp_extract_all({text}, {literal(WORD_PATTERN)}, 0)"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in the SQL expression ``body``, evaluating it once however often a lambda uses it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def pack_rows_with_key(documents: DataFrame, key: str = DOC_KEY) -> DataFrame:
    """Nest each document in a ``row`` struct next to its ``doc_key`` to avoid column name collisions in joins."""
    return documents.select(*aliased_columns(doc_key=key), struct("*").alias("row"))


def exclude_documents(
    documents: DataFrame, rejected: DataFrame, key: str = DOC_KEY
) -> DataFrame:
    """Drop documents whose ``key`` matches a ``doc_key`` in ``rejected``, preserving all columns."""
    rejected_keys = Lookup.store(rejected.select("doc_key").distinct(), ["doc_key"])
    unmatched, candidates = bloom_prefilter(
        pack_rows_with_key(documents, key), rejected_keys
    )
    return (
        candidates.join(rejected_keys.for_join(), "doc_key", "left_anti")
        .unionByName(unmatched)
        .select("row.*")
    )
