"""Generate prefix-filter signatures from token combinations, such that any two similar sets share a signature.

This is the partitioned k-wise scheme of Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens
are sorted by ascending frequency and assigned to frequency classes. A rare token is a signature by itself. Frequent
tokens are hashed into groups, and each k-combination of a group's prefix tokens forms a far more selective signature.

A set that has none of the signatures built from ``n`` such tokens is missing at least ``n - k + 1`` of those tokens.
The prefix is extended until the missing tokens would leave too little overlap to meet the threshold.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np

# Tokens that occur in up to 32 sets are used individually, those in up to 1,024 in pairs, and the rest in triples.
CLASS_LIMITS = (32, 1024)


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a Jaccard ``threshold``. ``class_limits`` affects the signature count, not the matches."""

    threshold: Fraction
    class_limits: tuple[int, ...] = CLASS_LIMITS

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens that a set of this size shares with any similar set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def signatures(
        self, size: int, shared_tokens: np.ndarray, frequencies: np.ndarray
    ) -> dict[int, int]:
        """Map each signature of a set to an upper bound on the overlap with any set that shares no earlier signature.

        Two sets that overlap in ``n`` tokens share a signature whose bound in both sets is at least ``n`` or the
        overlap required by the threshold, whichever is smaller. ``shared_tokens`` holds, in ascending order, those
        of the set's ``size`` tokens that also occur in other sets; the rest come first in the prefix but cannot match.
        """
        min_overlap = self.least_overlap(size)
        order = np.argsort(frequencies, kind="stable")
        tokens = shared_tokens[order]
        arities = np.searchsorted(self.class_limits, frequencies[order]) + 1
        n_rare = np.count_nonzero(arities == 1)
        overlap_bounds = dict(
            zip(
                tokens[:n_rare].tolist(),
                range(len(tokens), min_overlap - 1, -1),
                strict=False,
            )
        )
        max_overlap = len(tokens) - int(n_rare)
        if max_overlap < min_overlap:
            return overlap_bounds
        frequent_tokens = list(
            zip(tokens[n_rare:].tolist(), arities[n_rare:].tolist(), strict=True)
        )
        # Larger sets use more groups. The count is derived from a pair's required overlap so that both sets agree on it.
        for level in range(min_overlap.bit_length() - 1, max_overlap.bit_length()):
            for signature, bound in self._combinations(
                frequent_tokens, 1 << level, max(min_overlap, 1 << level)
            ):
                overlap_bounds[signature] = max(bound, overlap_bounds.get(signature, 0))
        return overlap_bounds

    def _combinations(
        self, frequent_tokens: list[tuple[int, int]], overlap: int, min_overlap: int
    ) -> list[tuple[int, int]]:
        """Return (signature, bound) tuples for pairs whose required overlap is between ``overlap`` and twice that."""
        n_groups, max_overlap = self._groups(overlap), len(frequent_tokens)
        signatures = []
        tokens_by_group = defaultdict(list)
        for token, arity in frequent_tokens:
            if max_overlap < min_overlap:
                break
            group_tokens, n_others = (
                (tokens_by_group[arity, token % n_groups], arity - 1)
                if n_groups
                else ([], 0)
            )
            if len(group_tokens) >= n_others:
                signatures += [
                    (reduce(xor, others, token), max_overlap)
                    for others in combinations(group_tokens, n_others)
                ]
                max_overlap -= 1
            group_tokens.append(token)
        return signatures

    def _groups(self, overlap: int) -> int:
        """Return a group count that puts a few prefix tokens in each group and still guarantees a shared signature.

        Each group of each class can hold ``k - 1`` common tokens without producing a shared signature. If even one
        group could leave the whole overlap undetected, return 0, meaning that all tokens are used individually.
        """
        undetected_per_group = math.comb(len(self.class_limits) + 1, 2)
        target_groups = math.ceil(overlap * (1 - self.threshold) / self.threshold / 2)
        return min(max(target_groups, 1), (overlap - 1) // undetected_per_group)
