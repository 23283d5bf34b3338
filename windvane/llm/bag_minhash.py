"""MinHash signatures, bitmap filters and exact similarity for bags (multisets) of word shingles.

The similarity of two bags is the weighted Jaccard index: over all shingles, the sum of the smaller
count divided by the sum of the larger. Signatures follow Ertl, "BagMinHash" (KDD 2018). Bitmaps
follow Sandes, Teodoro and Melo, "Bitmap filter" (Information Systems, 2020).
"""

import numpy as np
import pyarrow as pa

from windvane.llm.words import (
    STEP,
    Words,
    sizes_to_bounds,
    mix_hash,
    hash_ngrams,
    bounds_to_segment_ids,
    concat_ranges,
    count_hashes,
)

# Use integer ticks so that cumulative times do not depend on how many points are drawn per round.
_TICKS = 2.0**42
_NEVER = np.iinfo(np.int64).max
_POINTS_PER_ROUND = 1 << 14
_BITS_PER_SHINGLE, _LEAST_BITS = 4, 256


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


class Bags:
    """Shingle hashes and their counts for a batch of texts.

    Words are split on ASCII whitespace and lowercased. A text shorter than the shingle size
    produces a single shingle of all its words, and a text with no words produces none.
    """

    def __init__(self, texts: pa.Array, shingle_size: int):
        words = Words(texts, punctuation=True)
        shingles, bounds = hash_ngrams(
            words.hashes(), words.bounds, shingle_size, keep_short=True
        )
        self.sizes = np.diff(bounds)
        self.shingles, self.counts, self.bounds = count_hashes(shingles, bounds)

    def signatures(self, length: int) -> np.ndarray:
        """Compute BagMinHash signatures, one row per text.

        Two signatures match in any given slot with probability equal to the texts' similarity.

        Each unit of a shingle's weight is a level that emits points as a Poisson process of rate 1.
        Each point is assigned to a random signature slot, which keeps the minimum arrival time.
        Rather than being simulated individually, levels form a binary hierarchy that covers a
        weight with the ranges (0, 1], (1, 2], (2, 4] and so on. Each range is one process. Random
        bits assign each point to a level, and the point is accepted if the weight reaches it. A
        process stops once it passes its signature's maximum time, as it can no longer update it.
        """
        depths = _bit_lengths(self.counts - 1) + 1
        shingle_idx = np.repeat(np.arange(len(depths)), depths)
        depth = concat_ranges(0, depths)
        range_start = (1 << depth) >> 1
        width = np.maximum(range_start, 1)
        residual = self.counts[shingle_idx] - range_start
        state = mix_hash(self.shingles[shingle_idx] + depth.view(np.uint64))
        text_idx = bounds_to_segment_ids(self.bounds)[shingle_idx]
        elapsed = np.zeros(len(state), np.int64)

        min_times = np.full((len(self.sizes), length), _NEVER)
        while len(state):
            n_points = min(max(_POINTS_PER_ROUND // len(state), 1), length)
            states = state + STEP * np.arange(1, n_points + 1, dtype=np.uint64)[:, None]
            draws = mix_hash(states)
            log_uniform = np.log(
                ((draws >> np.uint64(11)).view(np.int64) + 0.5) / 2.0**53
            )
            times = elapsed + np.cumsum(
                (log_uniform * (-_TICKS / width)).astype(np.int64), axis=0
            )
            random_bits = (mix_hash(draws) >> np.uint64(1)).view(np.int64)
            slots = text_idx * length + (((random_bits >> 32) * length) >> 31)
            accepted_times = np.where(
                random_bits & (width - 1) < residual, times, _NEVER
            )
            np.minimum.at(min_times.ravel(), slots.ravel(), accepted_times.ravel())

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_idx])
            state = states[-1][active]
            elapsed = times[-1][active]
            text_idx = text_idx[active]
            width = width[active]
            residual = residual[active]
        return min_times

    def band_keys(self, n_bands: int, band_size: int) -> np.ndarray:
        """Return one row of LSH keys per text, hashing each signature band with its index."""
        bands = (
            self.signatures(n_bands * band_size)
            .view(np.uint64)
            .reshape(-1, n_bands, band_size)
        )
        keys = np.arange(n_bands, dtype=np.uint64) * STEP
        for row in range(band_size):
            keys = mix_hash(keys + bands[:, :, row])
        return keys.view(np.int64)

    def bitmaps(self) -> list[bytes]:
        """Build a power-of-two-sized bitmap per text, toggling one bit per shingle occurrence.

        Shared occurrences cancel out, so the Hamming distance between two bitmaps is at most the
        size of the bags' symmetric difference.
        """
        min_widths = np.maximum(self.sizes * _BITS_PER_SHINGLE, _LEAST_BITS)
        widths = 1 << _bit_lengths(min_widths - 1)
        occurrences = np.repeat(self.shingles, self.counts) + concat_ranges(
            0, self.counts
        ).view(np.uint64)
        text_idx = bounds_to_segment_ids(sizes_to_bounds(self.sizes))
        starts = sizes_to_bounds(widths)
        bit_idx = starts[text_idx] + (
            mix_hash(occurrences).view(np.int64) & (widths[text_idx] - 1)
        )
        bits = np.packbits(np.bincount(bit_idx, minlength=starts[-1]) & 1)
        return [bitmap.tobytes() for bitmap in np.split(bits, starts[1:-1] // 8)]

    def similarities(self, other: "Bags") -> np.ndarray:
        """Compute the exact similarity of each text to the text at the same index in ``other``."""
        overlap = np.zeros(len(self.sizes), np.int64)
        for i in range(len(overlap)):
            left, right = (slice(*bags.bounds[i : i + 2]) for bags in (self, other))
            _, left_idx, right_idx = np.intersect1d(
                self.shingles[left],
                other.shingles[right],
                assume_unique=True,
                return_indices=True,
            )
            overlap[i] = np.minimum(
                self.counts[left][left_idx], other.counts[right][right_idx]
            ).sum()
        return overlap / np.maximum(self.sizes + other.sizes - overlap, 1)


def find_candidate_pairs(
    labels: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], threshold: float
):
    """Yield ``(i, candidate indices, similarity upper bounds)`` for bags sorted by ascending size.

    Candidates are the bags after ``i`` that have a different label and pass the size and bitmap
    filters for the similarity ``threshold``. The filters produce no false negatives.
    """
    ends = np.searchsorted(sizes, sizes / threshold + 1e-6, "right")
    widths = np.array([len(bitmap) // 8 for bitmap in bitmaps])
    for width in np.unique(widths):
        start, stop = np.searchsorted(widths, [width, width + 1])
        unfolded = (
            np.frombuffer(bitmap, np.uint64)
            for bitmap in bitmaps[start : ends[stop - 1]]
        )
        folded = np.array(
            [np.bitwise_xor.reduce(bitmap.reshape(-1, width)) for bitmap in unfolded]
        )
        for i in range(start, stop):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 : ends[i]] != labels[i])
            if len(candidates):
                distance = np.bitwise_count(
                    folded[candidates - start] ^ folded[i - start]
                )
                distance = distance.sum(axis=1, dtype=np.int64)
                total_size = sizes[i] + sizes[candidates]
                upper_bound = (total_size - distance) / (total_size + distance)
                yield i, candidates[upper_bound >= threshold], upper_bound[
                    upper_bound >= threshold
                ]
