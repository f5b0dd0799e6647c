"""A BM25 inverted index for batched retrieval of all entries (documents) that meet a threshold.

Retrieval is block-max WAND (Ding and Suel, 2011) over blocks of consecutive entries (Dimopoulos,
Nepomnyachiy and Suel, 2013). All terms share the same block boundaries, so score upper bounds are
vectorized across queries, and cursors are opened only for queries that have a live block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from hitparade.llm.batches import (
    bounded_slices,
    offsets,
    run_ids,
    concat_ranges,
    run_starts,
)

K1, B = 1.2, 0.75

_BLOCK_ENTRIES = 4
_STOP_SHARE, _STOP_ENTRIES = 0.05, 8
_MIN_TERMS = 6
_BOUNDS_PER_BATCH = 1 << 20


class Bm25Index:
    """BM25 index with scores normalized by each entry's self-score, so one threshold fits all.

    A query is a set of terms. Stop words (terms that occur in more than 5% of entries) are dropped
    from every entry that has enough other terms.
    """

    def __init__(
        self,
        entry_ids: np.ndarray,
        term_ids: np.ndarray,
        n_terms: int,
        boosts: np.ndarray | None = None,
    ):
        """Build the index from per-token ``entry_ids`` and ``term_ids``, both zero-based.

        ``boosts`` are per-entry score multipliers, for entries that need a lower threshold.
        """
        lengths = np.bincount(entry_ids)
        n_entries = len(lengths)
        pairs, term_freq = np.unique(
            term_ids.astype(np.int64) * n_entries + entry_ids, return_counts=True
        )
        term_ids, entry_ids = np.divmod(pairs, n_entries)
        doc_freq = np.bincount(term_ids)[term_ids]
        idf = np.log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * lengths[entry_ids] / lengths.mean())
        weights = idf * term_freq * (K1 + 1) / (term_freq + length_norm)

        is_informative = doc_freq <= max(_STOP_ENTRIES, _STOP_SHARE * n_entries)
        is_indexed = is_informative | (
            np.bincount(entry_ids, is_informative)[entry_ids] < _MIN_TERMS
        )
        term_ids = term_ids[is_indexed]
        entry_ids = entry_ids[is_indexed]
        weights = weights[is_indexed]
        self.entries = entry_ids
        self.impacts = weights / np.bincount(entry_ids, weights)[entry_ids]
        if boosts is not None:
            self.impacts *= boosts[entry_ids]
        self.term_bounds = offsets(np.bincount(term_ids, minlength=n_terms))
        self._term_maxima = np.zeros(n_terms)
        np.maximum.at(self._term_maxima, term_ids, self.impacts)

        starts = run_starts(term_ids, entry_ids // _BLOCK_ENTRIES)
        self._n_blocks = -(-n_entries // _BLOCK_ENTRIES)
        self._blocks = entry_ids[starts] // _BLOCK_ENTRIES
        self._block_maxima = np.maximum.reduceat(self.impacts, starts)
        self._blocks_of_term = np.bincount(term_ids[starts], minlength=n_terms)
        self._first_block = offsets(self._blocks_of_term)

    def weakest_scores(
        self, entry_ids: np.ndarray, term_ids: np.ndarray, window_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a per-entry lower bound on the score of any ``window_sizes`` consecutive words.

        ``entry_ids`` and ``term_ids`` must be the tokens the index was built from, in order.
        Windows that contain only stop words are ignored.
        """
        n_entries = len(window_sizes)
        posting_keys = (
            run_ids(np.diff(self.term_bounds)).astype(np.int64) * n_entries
            + self.entries
        )
        token_keys = term_ids.astype(np.int64) * n_entries + entry_ids
        positions = np.minimum(
            np.searchsorted(posting_keys, token_keys), len(posting_keys) - 1
        )
        is_indexed = posting_keys[positions] == token_keys
        impact_per_token = self.impacts / np.bincount(
            positions[is_indexed], minlength=len(posting_keys)
        )
        prefix_sums = np.append(0, np.cumsum(impact_per_token[positions] * is_indexed))
        stops = np.arange(len(entry_ids)) + window_sizes[entry_ids]
        starts = np.flatnonzero(stops <= offsets(np.bincount(entry_ids))[entry_ids + 1])
        scores = prefix_sums[stops[starts]] - prefix_sums[starts]
        min_scores = np.ones(n_entries)
        np.minimum.at(min_scores, entry_ids[starts[scores > 0]], scores[scores > 0])
        return min_scores

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, entry_id, score)`` for every match scoring at least ``threshold``."""
        is_indexed = self._blocks_of_term[term_ids] > 0
        n_terms = len(self._blocks_of_term)
        pairs = np.sort(query_ids[is_indexed] * n_terms + term_ids[is_indexed])
        query_ids, term_ids = np.divmod(pairs[run_starts(pairs)], n_terms)
        query_offsets = offsets(np.bincount(query_ids))
        query_costs = (
            np.bincount(query_ids, self._blocks_of_term[term_ids]).astype(np.int64)
            + self._n_blocks
        )
        for batch in bounded_slices(query_costs, _BOUNDS_PER_BATCH):
            rows = slice(query_offsets[batch.start], query_offsets[batch.stop])
            block_counts = self._blocks_of_term[term_ids[rows]]
            block_indices = concat_ranges(
                self._first_block[term_ids[rows]], block_counts
            )
            row_offsets = np.repeat(
                (query_ids[rows] - batch.start) * self._n_blocks, block_counts
            )
            upper_bounds = np.bincount(
                row_offsets + self._blocks[block_indices],
                self._block_maxima[block_indices],
            )
            live_queries, live_blocks = np.divmod(
                np.flatnonzero(upper_bounds >= threshold), self._n_blocks
            )
            starts = run_starts(live_queries)
            for query_id, blocks in zip(
                live_queries[starts] + batch.start, np.split(live_blocks, starts[1:])
            ):
                query_terms = term_ids[
                    query_offsets[query_id] : query_offsets[query_id + 1]
                ]
                for entry_id, score in self._wand(
                    query_terms, blocks.tolist(), threshold
                ):
                    yield int(query_id), entry_id, score

    def _wand(
        self, term_ids: np.ndarray, live_blocks: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        entries = memoryview(self.entries)
        impacts = memoryview(self.impacts)
        starts = self.term_bounds[term_ids]
        stops = self.term_bounds[term_ids + 1]
        columns = (self.entries[starts], starts, stops, self._term_maxima[term_ids])
        cursors = sorted(zip(*(column.tolist() for column in columns)))
        while True:
            pivot = bisect_left(
                list(accumulate(cursor[3] for cursor in cursors)), threshold
            )
            if pivot == len(cursors):
                return
            block_index = bisect_left(live_blocks, cursors[pivot][0] // _BLOCK_ENTRIES)
            if block_index == len(live_blocks):
                return
            target = max(cursors[pivot][0], live_blocks[block_index] * _BLOCK_ENTRIES)
            if cursors[0][0] == target:
                score = sum(
                    impacts[pos]
                    for entry_id, pos, _, _ in cursors
                    if entry_id == target
                )
                if score >= threshold:
                    yield target, score
                target += 1
            n_to_advance = bisect_left(cursors, (target,))
            advanced_cursors = [
                (entries[next_pos], next_pos, stop, max_impact)
                for _, pos, stop, max_impact in cursors[:n_to_advance]
                if (next_pos := bisect_left(entries, target, pos, stop)) < stop
            ]
            cursors = sorted(cursors[n_to_advance:] + advanced_cursors)
