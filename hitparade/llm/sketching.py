"""Shingle sets and their fast similarity sketches.

See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). The probability that two
sketches match in a coordinate equals the Jaccard similarity of their sets, and the match count
satisfies the Chernoff bounds for independent trials, regardless of set size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hitparade.llm.batches import (
    TokenizedTexts,
    offsets,
    run_ids,
    concat_ranges,
    run_starts,
    hash_uint64,
    window_hashes,
)

_EMPTY = np.iinfo(np.uint64).max
_FRACTION_BITS = 48


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles as sorted 64-bit hashes, delimited by ``bounds`` offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        # Zero-pad each text so that texts shorter than a shingle still produce one window.
        starts = offsets(words.sizes + width - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.sizes)] = words.hashes()
        counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
        shingles = window_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
        for start, stop in pairwise(offsets(counts)):
            shingles[start:stop].sort()
        distinct_indices = run_starts(shingles, run_ids(counts))
        return cls(
            shingles[distinct_indices],
            np.searchsorted(distinct_indices, offsets(counts)),
        )

    @classmethod
    def concat(cls, parts: list[ShingleSets]) -> ShingleSets:
        sizes = np.concatenate([part.sizes() for part in parts])
        return cls(np.concatenate([part.hashes for part in parts]), offsets(sizes))

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[a:b]) for a, b in pairwise(self.bounds)
        ]

    def overlaps(
        self, row: int, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of one set with others. No set may be empty."""
        hashes = self.hashes[self.bounds[row] : self.bounds[row + 1]]
        other_sizes = self.bounds[other_rows + 1] - self.bounds[other_rows]
        other_hashes = self.hashes[concat_ranges(self.bounds[other_rows], other_sizes)]
        is_shared = (
            hashes.take(np.searchsorted(hashes, other_hashes), mode="clip")
            == other_hashes
        )
        intersection_sizes = np.add.reduceat(
            is_shared, offsets(other_sizes)[:-1], dtype=np.int64
        )
        return intersection_sizes, len(hashes) + other_sizes - intersection_sizes

    def sketches(self, bins: int) -> np.ndarray:
        """Return one sketch per set, as a row of ``bins`` 16-bit coordinates.

        Each round hashes every shingle to a bin and a value. A bin keeps the minimum value from
        the first round that hits it. Round ``bins + i`` assigns all shingles to bin ``i``, so no
        bin stays empty. A set is skipped once all its bins are filled (one round for large sets).
        """
        min_hashes = np.full((len(self.bounds) - 1, bins), _EMPTY)
        sizes = self.sizes()
        unfilled = np.flatnonzero(sizes)
        shingles = self.hashes
        row_offsets = np.repeat(unfilled * bins, sizes[unfilled])
        for round_index in range(2 * bins):
            if not len(unfilled):
                break
            hashes = hash_uint64(shingles, round_index)
            hashed_bins = (
                (hashes >> _FRACTION_BITS) * bins >> 64 - _FRACTION_BITS
            ).view(np.int64)
            flat_indices = row_offsets + (
                hashed_bins if round_index < bins else round_index - bins
            )
            values = hashes & (1 << _FRACTION_BITS) - 1 | round_index << _FRACTION_BITS
            np.minimum.at(min_hashes.reshape(-1), flat_indices, values)
            has_empty_bins = min_hashes[unfilled].max(axis=1) == _EMPTY
            if not has_empty_bins.all():
                active_mask = np.repeat(has_empty_bins, sizes[unfilled])
                unfilled = unfilled[has_empty_bins]
                shingles = shingles[active_mask]
                row_offsets = row_offsets[active_mask]
        return min_hashes.astype(np.uint16)


def binomial_lower_bound(trials: int, p: float, alpha: float) -> int:
    """Return the largest success count k with P(X < k) <= ``alpha``, X ~ Binomial(trials, p)."""
    pmf = (comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials))
    return sum(cdf <= alpha for cdf in accumulate(pmf))
