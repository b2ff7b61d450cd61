"""Vectorised NumPy kernels that tasks apply to one batch of rows at a time.

This module is pickled by value with the tasks, so executors need NumPy and Arrow but not this package.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The odd number nearest to 2**64 divided by the golden ratio.
_GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Centre-point pairs compared per chunk, sized so that the arrays stay in the CPU cache.
_PAIRS_PER_STEP = 80_000


def as_matrix(points: pa.Array, num_features: int) -> np.ndarray:
    """View a column of equal-length arrays as a matrix with one row per array."""
    return points.flatten().to_numpy().reshape(-1, num_features)


def unpack_blocks(
    blocks: Iterable[pa.Scalar], num_features: int
) -> Iterator[np.ndarray]:
    """View each column-major binary block as a matrix with one row per point."""
    for block in blocks:
        yield np.frombuffer(block.as_buffer()).reshape(num_features, -1).T


def nearest_centre_indices(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre. Ties go to the lowest index."""
    weights = -2 * centres.T
    squared_norms = (centres**2).sum(axis=1)
    chunks = np.array_split(points, len(points) * len(centres) // _PAIRS_PER_STEP + 1)
    return np.concatenate(
        [(chunk @ weights + squared_norms).argmin(axis=1) for chunk in chunks]
    )


def moments(points: np.ndarray) -> np.ndarray:
    """Return one column per point: its coordinates, 1 and its squared norm. Their sums give mean, count and variance."""
    point_moments = np.empty((points.shape[1] + 2, len(points)))
    point_moments[:-2], point_moments[-2], point_moments[-1] = (
        points.T,
        1,
        np.einsum("ij,ij->i", points, points),
    )
    return point_moments


def sum_cluster_moments(
    centre_sets: Sequence[np.ndarray], point_moments: np.ndarray
) -> np.ndarray:
    """Sum the points' ``moments`` by nearest centre, for each centre set. Ties go to the lowest index.

    The first centre of a set needs no scoring: the others are scored relative to it, and its sum is the remainder.
    """
    results = []
    total_moments = point_moments.sum(axis=1)
    for weights in _stacked_weights(centre_sets):
        sums = np.zeros((*weights.shape[:2], len(point_moments)))
        first_sums, other_sums = sums[0], sums[1:]
        for chunk, scores in (
            _iter_scores(weights[1:] - weights[0], point_moments)
            if len(other_sums)
            else ()
        ):
            membership = scores == scores.min(axis=0, initial=-np.finfo(float).tiny)
            if np.count_nonzero(membership) > np.count_nonzero(membership.any(axis=0)):
                membership &= membership.cumsum(axis=0) == 1
            scores[:] = membership.view(np.uint8)
            other_sums += (
                scores.reshape(-1, scores.shape[2]) @ point_moments[:, chunk].T
            ).reshape(other_sums.shape)
        first_sums[:] = total_moments - other_sums.sum(axis=0)
        first_sums[first_sums[:, -2] == 0] = 0
        results.extend(sums.swapaxes(0, 1))
    return np.vstack(results)


def boundary_point_mask(
    centre_sets: Sequence[np.ndarray],
    max_shifts: Sequence[np.ndarray | float],
    point_moments: np.ndarray,
) -> np.ndarray:
    """Flag points whose nearest centre in any set could change if the centres moved by up to ``max_shifts``.

    Each set has one shift per centre or a single shared shift. Moving a centre changes any distance to it by at
    most the distance moved.
    """
    is_boundary = np.zeros(point_moments.shape[1], bool)
    tolerance = (1e-6 * np.sqrt(1 + point_moments[-1])).astype(np.float32)
    for centres, max_shift in zip(centre_sets, max_shifts, strict=True):
        max_shift = np.reshape(max_shift, (-1, 1)).astype(np.float32)
        for chunk, scores in _iter_scores(_distance_weights(centres), point_moments):
            scores += point_moments[-1, chunk]
            # Single precision is sufficient because the upper bound allows for its rounding error.
            distances = scores.astype(np.float32)
            np.sqrt(np.abs(distances, out=distances), out=distances)
            distances += max_shift
            upper_bound = (
                distances.min(axis=0) * (1 + 5e-7)
                + tolerance[chunk]
                + 1e-6 * max_shift.max()
            )
            distances -= 2 * max_shift
            is_boundary[chunk] |= (distances <= upper_bound).sum(
                axis=0, dtype=np.min_scalar_type(len(centres))
            ) > 1
    return is_boundary


def _distance_weights(centres: np.ndarray) -> np.ndarray:
    """Return weights whose dot product with ``[x, 1]`` is ``|x - c|**2 - |x|**2`` for point ``x`` and each centre ``c``."""
    return np.concatenate(
        [-2 * centres, (centres**2).sum(axis=-1, keepdims=True)], axis=-1
    )


def _stacked_weights(centre_sets: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield distance weights for each group of consecutive equal-sized sets, indexed by centre and then by set."""
    return (
        _distance_weights(np.stack(list(group), axis=1))
        for _, group in itertools.groupby(centre_sets, len)
    )


def _iter_scores(
    weights: np.ndarray, point_moments: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk's slice and its scores under ``weights``, with points along the last axis."""
    flat_weights = weights.reshape(-1, weights.shape[-1])
    chunk_size = max(_PAIRS_PER_STEP // len(flat_weights), 1)
    for start in range(0, point_moments.shape[1], chunk_size):
        chunk = slice(start, start + chunk_size)
        yield chunk, (flat_weights @ point_moments[:-1, chunk]).reshape(
            *weights.shape[:-1], -1
        )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between ``points`` and ``other_points``."""
    squared_norm_sums = np.einsum("ij,ij->i", points, points)[:, None] + np.einsum(
        "ij,ij->i", other_points, other_points
    )
    sq_distances = squared_norm_sums - 2 * points @ other_points.T
    # Zero out the rounding error in distances between identical points.
    return np.where(sq_distances > 1e-14 * squared_norm_sums, sq_distances, 0)


def min_squared_distances(point_moments: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to its nearest centre from its ``moments``, or 1 if there are no centres."""
    if not len(centres):
        return np.ones(point_moments.shape[1])
    sq_distances = point_moments[-1] + np.concatenate(
        [
            scores.min(axis=0)
            for _, scores in _iter_scores(_distance_weights(centres), point_moments)
        ]
    )
    return np.where(sq_distances > 2e-14 * point_moments[-1], sq_distances, 0)


def weighted_sampling_keys(
    ids: np.ndarray, weights: np.ndarray, num_draws: int, seed: tuple[int, ...]
) -> np.ndarray:
    """Return a row of random keys per draw. An id has the smallest key with probability proportional to its weight."""
    hashes = ids ^ np.random.default_rng(seed).integers(
        2**64, size=(num_draws, 1), dtype=np.uint64
    )
    for _ in range(2):
        hashes = (hashes ^ hashes >> np.uint64(32)) * _GOLDEN_MULTIPLIER
    return -np.log((hashes + 0.5) / 2.0**64) / np.maximum(weights, 1e-200)


def silhouettes(
    distances: np.ndarray,
    labels: np.ndarray,
    reference_mask: np.ndarray,
    query_labels: np.ndarray,
) -> np.ndarray:
    """Return silhouette scores from the query points' ``distances`` to all points, using only those in ``reference_mask``."""
    clusters = np.unique(labels)
    membership = (labels[:, None] == clusters) & reference_mask[:, None]
    is_own_cluster = query_labels[:, None] == clusters
    distance_sums = distances @ membership.astype(float)
    cluster_sizes = membership.sum(axis=0)
    peer_counts = is_own_cluster @ cluster_sizes - 1
    intra_distances = distance_sums[is_own_cluster] / np.maximum(peer_counts, 1)
    inter_distances = np.where(
        is_own_cluster, np.inf, distance_sums / cluster_sizes
    ).min(axis=1)
    denominator = np.maximum(intra_distances, inter_distances)
    is_defined = (peer_counts > 0) & (denominator > 0) & np.isfinite(denominator)
    return np.divide(
        inter_distances - intra_distances,
        denominator,
        out=np.zeros(len(intra_distances)),
        where=is_defined,
    )


def find_leaf_nodes(
    values: np.ndarray,
    root: int,
    depth: int,
    feature: np.ndarray,
    threshold: np.ndarray,
    children: np.ndarray,
) -> np.ndarray:
    """Return the leaf that each row of ``values`` reaches in one tree. A leaf's child pointers refer to itself."""
    flat_values = values.ravel()
    row_offsets = np.arange(len(values)) * values.shape[1]
    node = np.full(len(values), root)
    for _ in range(depth):
        goes_right = flat_values.take(
            row_offsets + feature.take(node)
        ) > threshold.take(node)
        node = children.take(2 * node + goes_right)
    return node
