"""Find similarity edges between two groups of sets tile by tile, without materialising all candidate pairs.

When many sets have similarities close to the threshold, filters cannot determine which pairs match, so intersection
sizes are computed by matrix multiplication. Each tile compares a bounded partition of each group and returns at most
one edge per set.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bidyard.functions.formulas import clip, with_expressions, literal, aliased_columns
from bidyard.llm.ragged import parent_indices, flatten_list_array
from bidyard.llm.storage import Workspace
from bidyard.operators.joins import prepare_for_skew_join
from bidyard.runtime import shuffle_partitions

# A set's weight is its size plus this fixed overhead, so that capping the total weight also caps the number of sets.
_SET_WEIGHT = 512
# Minimum and maximum weight of one side of a tile. Within these bounds, each group is split into one tile per task.
SIDE_WEIGHTS = (2**15, 2**20)
_SHINGLES_PER_PRODUCT = 4096
_TILE = ["crowd", "stray_part", "mate_part"]


def link_in_tiles(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction, scratch: Workspace
) -> DataFrame:
    """Compare the ``is_stray`` members of each ``crowd`` with all its members and return edges spanning the matches.

    ``members`` must also have ``text_no``, ``size`` and ``component`` columns. The edges connect component ids.
    """
    weights = {
        "stray": f"IF(is_stray, size + {_SET_WEIGHT}, NULL)",
        "mate": f"size + {_SET_WEIGHT}",
    }
    total_area = " * ".join(f"double(sum({weight}))" for weight in weights.values())
    side_weight = clip(
        f"sqrt({total_area} / {shuffle_partitions(members.sparkSession)})",
        *map(literal, SIDE_WEIGHTS),
    )
    partition_counts = {
        f"{name}_parts": f"least(ceil(sum({weight}) / {side_weight}), count({weight}))"
        for name, weight in weights.items()
    }
    with_counts = members.join(
        prepare_for_skew_join(
            members.groupBy("crowd").agg(*aliased_columns(**partition_counts))
        ),
        "crowd",
    )
    with_shingles = scratch.store(
        with_counts.join(shingle_sets.select("text_no", "shared"), "text_no")
    )

    def assign_tiles(df: DataFrame, hash_column: str, replica_column: str) -> DataFrame:
        """Hash-partition rows along one tile axis and replicate them along the other.

        Both sides come from the same DataFrame, so columns must be re-aliased to be unambiguous in the cogroup.
        """
        tile_exprs = {
            hash_column: f"pmod(xxhash64(text_no), {hash_column}s)",
            replica_column: f"explode(sequence(0L, {replica_column}s - 1))",
        }
        return with_expressions(df, **tile_exprs).select(
            *aliased_columns(
                **{name: name for name in [*_TILE, "component", "size", "shared"]}
            )
        )

    def find_tile_edges(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        probe_sizes = probes["size"].to_numpy()[:, None]
        candidate_sizes = candidates["size"].to_numpy()
        min_overlap = -(
            -threshold.numerator
            * (probe_sizes + candidate_sizes)
            // (threshold.numerator + threshold.denominator)
        )
        is_match = (
            _intersection_sizes(probes["shared"], candidates["shared"]) >= min_overlap
        )
        return _spanning_links(
            is_match, probes["component"].to_numpy(), candidates["component"].to_numpy()
        )

    probes = assign_tiles(with_shingles.filter("is_stray"), "stray_part", "mate_part")
    candidates = assign_tiles(with_shingles, "mate_part", "stray_part")
    return (
        probes.groupBy(*_TILE)
        .cogroup(candidates.groupBy(*_TILE))
        .applyInArrow(find_tile_edges, "one long, other long")
        .distinct()
    )


def _intersection_sizes(
    left_sets: pa.ChunkedArray, right_sets: pa.ChunkedArray
) -> np.ndarray:
    """Return a matrix of the number of shingles shared by each left set and each right set."""
    sides = [
        flatten_list_array(side.combine_chunks()) for side in (left_sets, right_sets)
    ]
    common_shingles = pa.array(
        np.intersect1d(
            *(shingles.unique() for shingles, _ in sides), assume_unique=True
        )
    )
    coordinates = [
        (
            parent_indices(offsets),
            pc.index_in(shingles, common_shingles).fill_null(-1).to_numpy(),
        )
        for shingles, offsets in sides
    ]
    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int32)
    for chunk_start in range(0, len(common_shingles), _SHINGLES_PER_PRODUCT):
        chunk_size = min(_SHINGLES_PER_PRODUCT, len(common_shingles) - chunk_start)
        left, right = (
            np.zeros((n_sets, chunk_size), np.float32) for n_sets in overlaps.shape
        )
        for matrix, (row_idx, col_idx) in zip((left, right), coordinates, strict=True):
            in_chunk = (col_idx >= chunk_start) & (col_idx < chunk_start + chunk_size)
            matrix[row_idx[in_chunk], col_idx[in_chunk] - chunk_start] = 1
        overlaps += (left @ right.T).astype(np.int32)
    return overlaps


def _spanning_links(
    is_match: np.ndarray, left_components: np.ndarray, right_components: np.ndarray
) -> pa.Table:
    """Link each component to the minimum component id reachable within the tile, using label propagation."""
    src, dst = np.nonzero(is_match)
    dst += len(left_components)
    components = np.concatenate([left_components, right_components])
    labels = components.copy()
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return pa.table({"one": components, "other": labels}).filter(components != labels)
