"""T-occurrence search within one cell of the Jaccard join, using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

# Cost of a binary search relative to a merge step, from the paper. Determines how many posting lists count as long.
PROBE_COST = 0.0085


class InvertedIndex:
    """An inverted index over sorted shingle arrays. Sets must be ordered by size; a set's id is its position."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = [len(shingles) for shingles in sets]
        self.shingles, list_ids, self.lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # Concatenate all posting lists into one sorted array so that lookups across lists can be vectorized.
        self.postings = np.sort(
            list_ids * len(sets) + np.repeat(np.arange(len(sets)), self.sizes)
        )
        self.owners = (self.postings % len(sets)).tolist()
        self.ends = np.cumsum(self.lengths)

    def similar(
        self, query: np.ndarray, threshold: Fraction, candidates: list[int]
    ) -> Iterator[int]:
        """Yield the ids of candidate sets, no larger than the query, that meet the Jaccard similarity threshold.

        ``candidates`` must be sorted and is pruned in place. The caller may also remove ids from it between results,
        in which case the merge skips them.
        """
        numerator = threshold.numerator
        denominator = threshold.denominator
        query_size = len(query)

        def required_overlap(set_id: int) -> int:
            return -(
                -numerator
                * (query_size + self.sizes[set_id])
                // (numerator + denominator)
            )

        positions = np.searchsorted(self.shingles, query)
        list_ids = positions[self.shingles.take(positions, mode="clip") == query]
        min_size = -(-numerator * query_size // denominator)
        max_size = min(
            query_size,
            len(list_ids) * (numerator + denominator) // numerator - query_size,
        )
        start_id = bisect_left(self.sizes, min_size)
        end_id = bisect_right(self.sizes, max_size)
        candidates[:] = candidates[
            bisect_left(candidates, start_id) : bisect_left(candidates, end_id)
        ]
        if not candidates:
            return

        min_overlap = required_overlap(candidates[0])
        list_ids = list_ids[np.argsort(-self.lengths[list_ids], kind="stable")]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (PROBE_COST * math.log2(self.lengths[list_ids[0]]) + 1)),
        )
        long_list_bases = np.sort(list_ids[:n_long]) * len(self.sizes)
        for set_id, count in self._merge_skip(
            list_ids[n_long:], min_overlap - n_long, candidates
        ):
            remaining = required_overlap(set_id) - count
            if (
                remaining <= n_long
                and self._probe(long_list_bases + set_id) >= remaining
            ):
                yield set_id

    def _probe(self, postings: np.ndarray) -> int:
        """Count how many of the given postings are in the index, using binary search."""
        return np.count_nonzero(
            self.postings.take(np.searchsorted(self.postings, postings), mode="clip")
            == postings
        )

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, candidates: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Heap-merge posting lists, yielding (set id, count) for each candidate in at least ``min_count`` of them."""
        set_ids, ends = self.owners, self.ends[list_ids]
        heap = [
            (set_ids[start], start, end)
            for start, end in zip(
                (ends - self.lengths[list_ids]).tolist(), ends.tolist()
            )
        ]
        heapq.heapify(heap)
        while len(heap) >= min_count:
            current_id, popped = heap[0][0], []
            while heap and heap[0][0] == current_id:
                popped.append(heapq.heappop(heap))
            if len(popped) >= min_count:
                if current_id in candidates:
                    yield current_id, len(popped)
                target_id = current_id + 1
            else:
                # No set id below the head of the min_count-th list can appear in enough lists.
                popped += [
                    heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))
                ]
                target_id = heap[0][0]
            next_idx = bisect_left(candidates, target_id)
            if next_idx == len(candidates):
                return
            for _, start, end in popped:
                start = bisect_left(set_ids, candidates[next_idx], start, end)
                if start < end:
                    heapq.heappush(heap, (set_ids[start], start, end))


def merge_similar_clusters(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    indexed: np.ndarray,
    query_mask: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Merge each query set's cluster with those of similar ``indexed`` sets, and return the updated cluster labels.

    A merged cluster takes the smaller label. Sets in the same cluster are not compared, which keeps the search linear
    for a group of near-duplicates. A set that is both indexed and a query is compared only with earlier sets.
    """
    indexed_rows = np.array(
        sorted(np.flatnonzero(indexed), key=lambda row: len(sets[row])), dtype=np.int64
    )
    if not len(indexed_rows):
        return labels
    index = InvertedIndex([sets[row] for row in indexed_rows])
    merged = labels.copy()
    set_id_by_row = {row: set_id for set_id, row in enumerate(indexed_rows.tolist())}
    for row in sorted(
        np.flatnonzero(query_mask).tolist(), key=lambda row: len(sets[row])
    ):
        candidates = np.flatnonzero(
            merged[indexed_rows[: set_id_by_row.get(row)]] != merged[row]
        ).tolist()
        for match_id in (
            index.similar(sets[row], threshold, candidates) if candidates else ()
        ):
            new_label, old_label = sorted((merged[row], merged[indexed_rows[match_id]]))
            merged[merged == old_label] = new_label
            candidates[:] = np.compress(
                merged[indexed_rows[candidates]] != new_label, candidates
            ).tolist()
    return merged


def sum_neighbour_weights(
    sets: Sequence[np.ndarray],
    ids: np.ndarray,
    weights: np.ndarray,
    indexed: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Sum the ``weights`` of each set's similar neighbours, over pairs of one ``indexed`` and one non-indexed set.

    A pair contributes to both totals, but only if the indexed set sorts first by (size, id). This prevents double
    counting when the same pair appears in another cell with the roles reversed.
    """
    totals = np.zeros(len(sets), np.int64)
    sort_keys = list(zip(map(len, sets), ids.tolist()))
    indexed_rows = np.array(
        sorted(np.flatnonzero(indexed), key=sort_keys.__getitem__), dtype=np.int64
    )
    if not len(indexed_rows):
        return totals
    index = InvertedIndex([sets[row] for row in indexed_rows])
    for row in np.flatnonzero(~indexed):
        candidates = list(
            range(bisect_left(indexed_rows, sort_keys[row], key=sort_keys.__getitem__))
        )
        neighbours = indexed_rows[list(index.similar(sets[row], threshold, candidates))]
        totals[row] += weights[neighbours].sum()
        totals[neighbours] += weights[row]
    return totals
