"""Prefix filtering with multiple global token orderings (Rong et al., 2013), for sets that fit in one task.

If two sets have a Jaccard similarity of at least t, their prefixes of ``size - ceil(t * size) + 1`` tokens
overlap under any global token ordering. A candidate pair must therefore pass the filter under every
ordering, and false positives from one ordering are usually pruned by the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from bedcensus.llm.shingles import splitmix64

_TOKENS_PER_BATCH = 2048


@dataclass(frozen=True)
class PrefixFilter:
    """Find links between token sets: pairs whose Jaccard similarity is at least ``threshold``.

    Every ordering sorts tokens by frequency level, rarest first, and breaks ties with a different hash.
    ``levels`` is indexed by ``token % len(levels)``. It affects only the number of candidates, never the links.
    """

    threshold: Fraction
    orders: int
    levels: np.ndarray

    def level(self, tokens: np.ndarray) -> np.ndarray:
        return self.levels[tokens % len(self.levels)]

    def prefix(self, tokens: np.ndarray, order: int) -> np.ndarray:
        """Return the prefix of a sorted token set under the given ordering."""
        length = (
            len(tokens)
            + -len(tokens) * self.threshold.numerator // self.threshold.denominator
            + 1
        )
        tie_breakers = splitmix64(tokens.view(np.uint64) + np.uint64(order)) >> 8
        return tokens[
            np.argsort(
                self.level(tokens).astype(np.uint64) << 56 | tie_breakers, kind="stable"
            )[:length]
        ]

    def candidates(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return an upper-triangular mask of the pairs that pass the size filter and every prefix filter."""
        sizes = np.array([len(tokens) for tokens in sets])
        is_candidate = (
            sizes[:, None] * self.threshold.denominator
            >= sizes * self.threshold.numerator
        )
        is_candidate = np.triu(is_candidate & is_candidate.T, 1)
        for order in range(self.orders):
            is_candidate &= token_overlap_matrix(
                [self.prefix(tokens, order) for tokens in sets]
            )
        return is_candidate

    def spanning_links(
        self, sets: list[np.ndarray], components: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Verify candidate pairs in different connected ``components`` and yield the links that merge them."""
        candidates = self.candidates(sets)
        verify = self._verifier(sets)
        components = components.copy()
        for left in range(len(sets)):
            right_indices = np.flatnonzero(
                candidates[left] & (components != components[left])
            )
            for right, similarity in zip(*verify(left, right_indices)):
                if components[right] != components[left]:
                    components[components == components[right]] = components[left]
                    yield left, right, similarity

    def link_counts(
        self, sets: list[np.ndarray], copy_counts: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Sum ``copy_counts`` over each set's linked sets, considering only the pairs in ``pair_mask``."""
        verify = self._verifier(sets)
        counts = np.zeros(len(sets), np.int64)
        for left, is_candidate in enumerate(self.candidates(sets) & pair_mask):
            linked, _ = verify(left, np.flatnonzero(is_candidate))
            counts[left] += copy_counts[linked].sum()
            counts[linked] += copy_counts[left]
        return counts

    def _verifier(
        self, sets: list[np.ndarray]
    ) -> Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Build a function that returns which of a set's candidates meet the threshold, and their similarities."""
        sizes = np.array([len(tokens) for tokens in sets])
        vocabulary, token_ids = np.unique(np.concatenate(sets), return_inverse=True)
        encoded_sets = np.split(token_ids, sizes.cumsum()[:-1])
        in_set = np.zeros(len(vocabulary), bool)

        def verify(
            left: int, right_indices: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            if not len(right_indices):
                return right_indices, np.zeros(0)
            in_set[encoded_sets[left]] = True
            hits = in_set[
                np.concatenate([encoded_sets[right] for right in right_indices])
            ]
            in_set[encoded_sets[left]] = False
            intersection = np.add.reduceat(
                hits,
                sizes[right_indices].cumsum() - sizes[right_indices],
                dtype=np.int64,
            )
            union = sizes[left] + sizes[right_indices] - intersection
            is_link = (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
            return right_indices[is_link], (intersection / union)[is_link]

        return verify


def token_overlap_matrix(prefixes: list[np.ndarray]) -> np.ndarray:
    """Return a boolean matrix marking the pairs of prefixes that share a token."""
    rows = np.repeat(np.arange(len(prefixes)), [len(prefix) for prefix in prefixes])
    _, token_ids, counts = np.unique(
        np.concatenate(prefixes), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = rows[is_shared[token_ids]]
    columns = (is_shared.cumsum() - 1)[token_ids[is_shared[token_ids]]]
    overlaps = np.zeros((len(prefixes), len(prefixes)), bool)
    for start in range(0, is_shared.sum(), _TOKENS_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _TOKENS_PER_BATCH)
        incidence = np.zeros(
            (len(prefixes), columns[in_batch].max() - start + 1), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps |= incidence @ incidence.T > 0
    return overlaps
