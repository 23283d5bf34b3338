"""Detect benchmark items in training documents, including edited or reworded copies.

Short word n-grams from the items serve as *seeds*. A scan joins them to the documents, extracts the
candidate passage around each match, and aligns it to the item with Smith-Waterman. Case,
punctuation and whitespace are ignored. Seeds are never dropped for being frequent in documents or
items. To keep common phrases cheap, alignment is skipped for passages that contain too few of the
item's words to be a leak in any order.

The scan uses a map-side join, so no text is shuffled. The benchmark is broadcast in bounded-size
blocks, so a larger benchmark needs more scans but no more memory. Items with identical text are
deduplicated by text hash (the ``wording`` column) and aligned once. Items also share an alignment
if they differ only in words absent from the passage, such as questions about the same reading text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from windvane.llm.alignment import GAP, MATCH, MISMATCH, Spans, align
from windvane.llm.frames import pin, row_key, sanitise_text, anti_join
from windvane.llm.words import (
    STEP,
    HashIndex,
    Words,
    sizes_to_bounds,
    mix_hash,
    hash_ngrams,
    bounds_to_segment_ids,
    chunk_slices,
    concat_ranges,
    utf8_bytes,
)
from windvane.operators.keyed import join_lookup

_SCAN_BYTES = 1 << 20
_PAIRED_HITS = 1 << 19
_ALIGNED_WORDS = 1 << 16


@dataclass(frozen=True)
class DecontaminationConfig:
    """Seed length, leak thresholds and broadcast block size for decontamination."""

    # Seed length in words.
    short_seed: int = 3
    # The leak threshold is the score of a verbatim copy of this fraction of the item. That length
    # is raised to at least min_words, then capped at sure_words and at the item's own length.
    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    # Approximate bytes of benchmark text per broadcast block.
    block_bytes: int = 8 << 20


def _chunk_by_group(pair_counts: np.ndarray, bounds: np.ndarray) -> Iterator[slice]:
    """Yield slices with a bounded number of pairs, splitting only at the given group bounds."""
    for chunk in chunk_slices(
        np.diff(sizes_to_bounds(pair_counts)[bounds]), _PAIRED_HITS
    ):
        yield slice(bounds[chunk.start], bounds[chunk.stop])


class _VocabularyFilter:
    """A Bloom filter over each sequence's words. It has false positives but no false negatives."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        bits = min(len(words).bit_length() + 6, 25)
        self._shift = np.uint64(64 - bits)
        self._present = np.zeros(1 << bits, bool)
        self._present[self._cells(np.arange(len(sizes)), words, sizes)] = True

    def _cells(
        self, sequence_ids: np.ndarray, words: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        salts = np.repeat(mix_hash(sequence_ids.astype(np.uint64)), sizes)
        return ((words ^ salts) >> self._shift).view(np.int64)

    def admit(
        self, sequence_ids: np.ndarray, words: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Flag the words that may occur in their sequence, given ``sizes`` words per sequence."""
        return self._present[self._cells(sequence_ids, words, sizes)]


class _BenchmarkBlock:
    """A block of benchmark items, with their word hashes and a hash index of their seeds."""

    def __init__(self, table: pa.Table, config: DecontaminationConfig):
        self.wordings = table["wording"].combine_chunks()
        words = Words(table["text"].combine_chunks())
        self.words = words.hashes()
        self.starts = words.bounds
        self.sizes = np.diff(words.bounds)
        self._screening, self._vocabularies = config, _VocabularyFilter(
            self.words, self.sizes
        )
        min_matches = np.maximum(
            np.ceil(self.sizes * config.min_share), config.min_words
        )
        self.needed = MATCH * np.minimum(
            min_matches, np.minimum(self.sizes, config.sure_words)
        )

        ngrams, bounds = hash_ngrams(self.words, self.starts, config.short_seed)
        postings = {
            "gram": ngrams,
            "item": bounds_to_segment_ids(bounds),
            "offset": concat_ranges(0, np.diff(bounds)),
        }
        # Keep one entry per item and n-gram to avoid a cross product of offsets on repetitive text.
        offsets = pd.DataFrame(postings).groupby(["gram", "item"])["offset"]
        self._seeds = seeds = offsets.agg(earliest="min", latest="max").reset_index()
        self.index = HashIndex(seeds["gram"].to_numpy())
        self._entries = np.append(
            np.searchsorted(seeds["gram"], self.index.keys), len(seeds)
        )

    def _holders(self, slots: np.ndarray) -> np.ndarray:
        return self._entries[slots + 1] - self._entries[slots]

    def _pairs(self, slots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each position in ``slots`` with its seed's entries, in chunks of whole items."""
        positions, (slots, counts) = np.argsort(slots), np.unique(
            slots, return_counts=True
        )
        item_counts = self._holders(slots)
        entries = concat_ranges(self._entries[slots], item_counts)
        items = self._seeds["item"].to_numpy()[entries]
        order = np.argsort(items)
        starts, counts = (
            np.repeat(arr, item_counts)[order]
            for arr in (sizes_to_bounds(counts)[:-1], counts)
        )
        for chunk in _chunk_by_group(
            counts, sizes_to_bounds(np.unique(items, return_counts=True)[1])
        ):
            hit_idx = positions[concat_ranges(starts[chunk], counts[chunk])]
            yield hit_idx, np.repeat(entries[order[chunk]], counts[chunk])

    def hits(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the seed hits in a batch of texts as (text index, word offset, seed entry) arrays.

        Each hit is paired with every item that contains the seed. Pairs are yielded in chunks to
        bound memory, and all pairs for the same text and item stay in one chunk.
        """
        ngrams, ngram_bounds = hash_ngrams(words, bounds, self._screening.short_seed)
        positions, slots = self.index.find(ngrams)
        hit_bounds = np.searchsorted(positions, ngram_bounds)
        text_idx = bounds_to_segment_ids(hit_bounds)
        positions -= ngram_bounds[text_idx]
        for chunk in _chunk_by_group(self._holders(slots), hit_bounds):
            for hit_idx, entry_idx in self._pairs(slots[chunk]):
                yield text_idx[chunk][hit_idx], positions[chunk][hit_idx], entry_idx

    def passages(
        self, hits: tuple[np.ndarray, ...], bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return candidate passages as (text index, item index, word offset, size) arrays.

        Passages are padded by half the item's length on both sides, and merged if they overlap.
        """
        text_idx, position, entry_idx = hits
        columns = "item", "earliest", "latest"
        item_idx, min_offset, max_offset = (
            self._seeds[name].to_numpy()[entry_idx] for name in columns
        )
        item_size = self.sizes[item_idx]
        text_sizes = np.diff(bounds)
        start = np.maximum(position - max_offset - item_size // 2, 0)
        end = np.minimum(
            position - min_offset + item_size + item_size // 2, text_sizes[text_idx]
        )

        # Sort starts and ends independently. A gap occurs where every started passage has ended.
        shape = len(text_sizes), len(self.sizes), text_sizes.max() + 1
        start, end = (
            np.sort(np.ravel_multi_index((text_idx, item_idx, pos), shape))
            for pos in (start, end)
        )
        is_boundary = np.ones(len(text_idx) + 1, bool)
        is_boundary[1:-1] = start[1:] > end[:-1]
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        return *np.unravel_index(start[is_first], shape), end[is_last] - start[is_first]

    def within_reach(self, item_idx: np.ndarray, passages: Spans) -> np.ndarray:
        """Flag the passages whose score upper bound reaches the leak threshold.

        The bound treats every word that occurs anywhere in the item as a match. Any other word
        incurs a mismatch or gap penalty, so unflagged passages cannot be leaks.
        """
        words, starts, sizes = passages
        in_item = self._vocabularies.admit(
            item_idx, words[concat_ranges(starts, sizes)], sizes
        )
        word_scores = np.where(in_item, MATCH, -min(MISMATCH, GAP))
        # Start each passage below all earlier prefix sums so that no subarray spans two passages.
        deltas = word_scores.copy()
        offsets = sizes_to_bounds(sizes)[:-1]
        deltas[offsets[1:]] -= MATCH * sizes[:-1]
        prefix_sums = np.cumsum(deltas)
        subarray_scores = prefix_sums - np.minimum.accumulate(prefix_sums - word_scores)
        return np.maximum.reduceat(subarray_scores, offsets) >= self.needed[item_idx]

    def align(self, item_idx: np.ndarray, passages: Spans) -> tuple[np.ndarray, ...]:
        """Align each item to its passage and return the raw scores, starts and ends.

        The result depends only on the words shared with the passage and their positions in the
        item. Items are grouped by these, and only one representative per group is aligned.
        """
        words, starts, sizes = passages
        _, unique_idx, passage_idx, _ = np.unique_all(starts << 32 | sizes)
        passage_vocab = _VocabularyFilter(
            words[concat_ranges(starts[unique_idx], sizes[unique_idx])],
            sizes[unique_idx],
        )
        lengths = self.sizes[item_idx]
        item_words = self.words[concat_ranges(self.starts[item_idx], lengths)]
        hashes = mix_hash(
            item_words + concat_ranges(0, lengths).view(np.uint64)
        ) * passage_vocab.admit(passage_idx, item_words, lengths)
        group_keys = (
            np.add.reduceat(hashes, sizes_to_bounds(lengths)[:-1])
            + passage_idx.view(np.uint64) * STEP
        )
        _, rep_idx, group_idx, _ = np.unique_all(group_keys)
        alignments = align(
            (self.words, self.starts[item_idx[rep_idx]], lengths[rep_idx]),
            (words, starts[rep_idx], sizes[rep_idx]),
        )
        return tuple(column[group_idx] for column in alignments)


def _iter_hashed_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield chunks of rows with their word hashes and per-text bounds."""
    for batch in batches:
        for chunk in chunk_slices(np.diff(utf8_bytes(batch["text"])[1]), _SCAN_BYTES):
            words = Words(batch["text"][chunk])
            yield batch[chunk], words.hashes(), words.bounds


def _find_candidates(
    block: _BenchmarkBlock, words: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple]:
    """Yield the candidate passages in a batch of texts, in chunks to be aligned together."""
    for hits in block.hits(words, bounds):
        text_idx, item_idx, offset, size = passages = block.passages(hits, bounds)
        is_candidate = np.zeros(len(text_idx), bool)
        for chunk in chunk_slices(size, _ALIGNED_WORDS):
            spans = words, bounds[text_idx[chunk]] + offset[chunk], size[chunk]
            is_candidate[chunk] = block.within_reach(item_idx[chunk], spans)
        candidates = np.flatnonzero(is_candidate)
        for chunk in chunk_slices(
            np.maximum(size, block.sizes[item_idx])[candidates], _ALIGNED_WORDS
        ):
            yield tuple(column[candidates[chunk]] for column in passages)


def _find_block_leaks(texts: DataFrame, benchmark_block: _BenchmarkBlock) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(benchmark_block)

    def align_passages(batches: Iterator[pa.RecordBatch]):
        block = broadcast_block.value
        for batch, words, bounds in _iter_hashed_chunks(batches):
            for text_idx, item_idx, offset, size in _find_candidates(
                block, words, bounds
            ):
                raw_scores, start, end = block.align(
                    item_idx, (words, bounds[text_idx] + offset, size)
                )
                columns = {
                    "key": batch["key"].take(text_idx),
                    "wording": block.wordings.take(item_idx),
                    "score": raw_scores / (MATCH * block.sizes[item_idx]),
                    "first_word": offset + start,
                    "n_words": end - start,
                }
                yield pa.record_batch(columns).filter(
                    raw_scores >= block.needed[item_idx]
                )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, wording long, score double, first_word long, n_words long"
    )
    leaks = pin(texts.mapInArrow(align_passages, schema), "leaks")
    broadcast_block.unpersist()
    return leaks


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and text hash (``wording``)."""
    text_hash = xxhash64(sanitise_text()).alias("wording")
    return benchmark.select(col("item_id").cast("long"), text_hash).distinct()


def _find_all_leaks(
    documents: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    texts = documents.select(
        row_key("text").alias("key"), sanitise_text().alias("text")
    )
    item_texts = benchmark.select(sanitise_text().alias("text")).distinct()
    item_texts = item_texts.withColumn("wording", xxhash64("text"))
    total_bytes = item_texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / config.block_bytes)

    def scan_block(block_id: int) -> DataFrame:
        in_block = pmod("wording", lit(n_blocks)) == block_id
        return _find_block_leaks(
            texts, _BenchmarkBlock(item_texts.where(in_block).toArrow(), config)
        )

    return reduce(DataFrame.unionByName, map(scan_block, range(n_blocks)))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Find passages that copy an item from ``benchmark``, a table with ``item_id`` and ``text``.

    Returns ``doc_id``, ``item_id``, ``score`` (1 for a full verbatim copy), and the passage's
    zero-based ``first_word`` and ``n_words``. If alignments in a passage tie, the last is used.

    Null and empty texts have no leaks, and items shorter than a seed are never found. The score
    threshold is inclusive. Duplicate documents each produce their own rows; duplicate items count
    once. The result is empty if either table is empty. Other columns are ignored.
    """
    leaks = _find_all_leaks(documents, benchmark, config).join(
        _distinct_items(benchmark), "wording"
    )
    return leaks.select("key.doc_id", "item_id", "score", "first_word", "n_words")


def screen_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated`` and a ``find_leaks`` summary.

    ``n_items`` counts the matched items, distinct by id and text. ``item_id`` and ``score`` come
    from the best alignment, with ties broken by lowest item id. Clean documents get null and 0.
    """
    leaks = _find_all_leaks(documents, benchmark, config)
    items_by_text = _distinct_items(benchmark).groupBy("wording")
    item_lookup = items_by_text.agg(
        F.min("item_id").alias("item_id"), count("*").alias("copies")
    )
    best_scores = leaks.groupBy("key", "wording").agg(F.max("score").alias("score"))
    matches = join_lookup(best_scores, item_lookup, "wording")
    summary = matches.groupBy("key").agg(
        F.sum("copies").alias("n_items"),
        min_by("item_id", struct(-col("score"), "item_id")).alias("item_id"),
        F.max("score").alias("score"),
    )
    screened = documents.select(row_key("text").alias("key")).join(
        summary, "key", "left"
    )
    is_contaminated = col("n_items").isNotNull().alias("contaminated")
    results = screened.select(
        "key.doc_id", is_contaminated, "n_items", "item_id", "score"
    )
    return results.fillna(0, ["n_items", "score"])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` finds a leak, preserving all columns."""
    leaks = _find_all_leaks(documents, benchmark, config)
    return anti_join(documents, row_key("text"), leaks)
