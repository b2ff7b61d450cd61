"""Keep most texts out of the shuffle when joining them with a lookup table that is too large to broadcast.

A Bloom filter of the lookup keys is broadcast instead. The filter is a table of 64-bit words whose size is capped by
the broadcast limit, and each key sets a few bits in a single word. It only affects which rows are shuffled, never
which rows match.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from bidyard.functions.formulas import with_expressions, aliased_columns
from bidyard.operators.joins import Lookup
from bidyard.runtime import broadcast_limit

_BITS_PER_KEY = 3
_BYTES_PER_ROW = 24
# At this load the false positive rate is about 1/6. A more saturated filter would hardly be worth its cost.
_MAX_KEYS_PER_WORD = 16


class PrefilterResult(NamedTuple):
    """The input rows, split into ``cleared`` (definitely no match) and ``suspects`` (possible match)."""

    cleared: DataFrame
    suspects: DataFrame


def bloom_prefilter(df: DataFrame, lookup: Lookup) -> PrefilterResult:
    """Split ``df`` by whether ``lookup`` may contain each row's join key. The key column types must match.

    All rows are returned as ``suspects`` if the lookup is small enough to broadcast or has too many keys for the filter.
    """
    max_words = broadcast_limit(df.sparkSession) // _BYTES_PER_ROW
    n_keys = 0 if lookup.is_small else lookup.table.count()
    if not 0 < n_keys <= _MAX_KEYS_PER_WORD * max_words:
        return PrefilterResult(df.filter("false"), df)
    key_columns = ", ".join(lookup.keys)
    word_index = f"pmod(xxhash64({key_columns}), {min(n_keys, max_words)})"
    bit_mask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key_columns}), {6 * i}) & 63)"
        for i in range(_BITS_PER_KEY)
    )
    bloom_filter = lookup.table.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    probed = with_expressions(df, _word=word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    is_absent = expr(f"(({bit_mask}) & ~coalesce(_bits, 0L)) != 0")
    return PrefilterResult(
        probed.filter(is_absent).select(*df.columns),
        probed.filter(~is_absent).select(*df.columns),
    )
