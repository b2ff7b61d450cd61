"""SimHash fingerprinting and Hamming radius search using built-in Spark SQL functions.

The search uses multi-index hashing (Norouzi et al., 2012). If two fingerprints differ in at most ``radius`` bits,
then at least one of their ``n_blocks`` blocks differs in at most ``radius // n_blocks`` bits. The index contains every
value within that distance of each block, so an equi-join on block values finds all such pairs.
"""

from __future__ import annotations

from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, posexplode

from bidyard.functions.formulas import with_expressions
from bidyard.operators.joins import Lookup

FINGERPRINT_BITS = 64


def fingerprint(feature: str, weight: str) -> str:
    """Build a SQL aggregate that computes the SimHash of hashed features, setting each bit by strict weighted majority."""
    votes = (
        f"sum(IF(getbit({feature}, {bit}) = 1, {weight}, -{weight}))"
        for bit in range(FINGERPRINT_BITS)
    )
    return " | ".join(
        f"IF({vote} > 0, shiftleft(1L, {bit}), 0L)" for bit, vote in enumerate(votes)
    )


def hamming_join(
    probes: DataFrame, targets: DataFrame, join_key: str, radius: int, n_blocks: int
) -> DataFrame:
    """Join probes to targets that have the same ``join_key`` and a fingerprint within Hamming distance ``radius``.

    The result has ``distance`` and all columns of both inputs except ``fingerprint``. The index is built on ``targets``.
    """
    if not 2 <= n_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"A fingerprint is cut into 2 to {FINGERPRINT_BITS} blocks, not {n_blocks}."
        )
    block_exprs, neighbour_exprs = [], []
    for low, high in pairwise(
        FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)
    ):
        block_exprs.append(
            f"(shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1}L)"
        )
        bit_flips = (
            bits
            for count in range(radius // n_blocks + 1)
            for bits in combinations(range(high - low), count)
        )
        masks = ", ".join(f"{sum(1 << bit for bit in bits)}L" for bits in bit_flips)
        neighbour_exprs.append(
            f"transform(array({masks}), mask -> mask ^ {block_exprs[-1]})"
        )
    target_blocks = targets.select(
        "*", posexplode(array(*map(expr, neighbour_exprs))).alias("block", "values")
    )
    entries = (
        with_expressions(target_blocks, value="explode(values)")
        .drop("values")
        .withColumnRenamed("fingerprint", "indexed")
    )
    index = Lookup.store(entries, [join_key, "block", "value"])
    probe_blocks = probes.select(
        "*", posexplode(array(*map(expr, block_exprs))).alias("block", "value")
    )
    pairs = with_expressions(
        probe_blocks.join(index.for_join(), list(index.keys)),
        distance="bit_count(fingerprint ^ indexed)",
    )
    return (
        pairs.filter(f"distance <= {radius}")
        .drop("block", "value", "fingerprint", "indexed")
        .distinct()
    )
