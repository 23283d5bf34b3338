"""Bytes, words and n-grams of a batch of texts, as flat NumPy arrays.

A batch is stored as values and *bounds* (offsets): text ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays derived from this many bytes of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
STEP = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIXERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIXERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive segments with the given sizes."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items totalling at most ``max_size``; a larger item gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null string or binary values, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a batch into chunks of about ``chunk_bytes`` bytes, keeping each text whole."""
    return (
        texts[chunk]
        for chunk in chunk_slices(np.diff(utf8_bytes(texts)[1]) + 64, chunk_bytes)
    )


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return (data | 0x20) - np.uint8(ord("a")) < 26


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Flag ASCII alphanumerics and all non-ASCII bytes but Latin-1, general and CJK punctuation."""
    mask = is_ascii_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    latin1_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data | 1 == 0xE3)
    punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
    mask[
        np.concatenate(
            (
                latin1_starts,
                latin1_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            )
        )
    ] = False
    return mask


class Words:
    """The lower-cased words of a batch of texts.

    A word is a sequence of letters and digits or, with ``punctuation``, anything but ASCII whitespace.
    """

    def __init__(self, texts: pa.Array, punctuation: bool = False):
        data, text_bounds = utf8_bytes(pc.utf8_lower(texts))
        if punctuation:
            is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
        else:
            is_word_byte = _is_alphanumeric(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_bounds] = False
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self._data = np.concatenate((data, np.zeros(8, np.uint8)))
        self.lengths = (
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - self._starts
        )
        self.bounds = np.searchsorted(self._starts, text_bounds)

    def _cells(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as one little-endian integer."""
        byte_windows = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return byte_windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]

    def stems(self, n_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``n_bytes`` bytes (at most eight) of each word."""
        return mix_hash(self._cells(self._starts, np.minimum(self.lengths, n_bytes)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = self.stems(8) + self.lengths.view(np.uint64) * STEP
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = mix_hash(
            self._cells(
                self._starts[word_indices] + offsets,
                self.lengths[word_indices] - offsets,
            )
        )
        np.add.at(hashes, word_indices, mix_hash(tail_hashes + offsets.view(np.uint64)))
        return hashes


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, ngram_size: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word n-gram within each text and return the hashes and per-text bounds.

    With ``keep_short``, a text with 1 to ``ngram_size - 1`` words gets one hash of all its words.
    """
    word_counts = np.diff(bounds)
    ngram_counts = np.maximum(
        word_counts - ngram_size + 1, np.minimum(word_counts, 1) if keep_short else 0
    )
    starts = bounds[:-1] + ngram_size * np.arange(len(word_counts))
    padded = np.zeros(len(hashes) + ngram_size * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hashes
    rolling_hashes = padded[:-ngram_size].copy()
    for offset in range(1, ngram_size):
        rolling_hashes *= STEP
        rolling_hashes += padded[offset : offset - ngram_size]
    return mix_hash(
        rolling_hashes[concat_ranges(starts, ngram_counts)]
    ), sizes_to_bounds(ngram_counts)


def count_hashes(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, their counts, and per-text bounds."""
    sorted_hashes = hashes.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        sorted_hashes[start:end].sort()
    is_run_start = np.ones(len(sorted_hashes) + 1, bool)
    is_run_start[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, bounds),
    )


class HashIndex:
    """Looks up hashes in a sorted set. A prefilter on the leading bits rejects most non-members."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        prefix_bits = min(len(self.keys).bit_length() + 5, 24)
        self._shift = np.uint64(64 - prefix_bits)
        self._present = np.zeros(1 << prefix_bits, bool)
        self._present[self.keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matches in ``hashes`` and the corresponding indices in ``keys``."""
        candidates = np.flatnonzero(
            self._present[(hashes >> self._shift).view(np.int64)]
        )
        key_indices = np.minimum(
            np.searchsorted(self.keys, hashes[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]
