"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from functools import cached_property, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from windvane.llm.frames import sanitise_text
from windvane.llm.words import (
    STEP,
    sizes_to_bounds,
    chunk_texts,
    is_ascii_letter,
    mix_hash,
    concat_ranges,
    utf8_bytes,
)

ENCODING_BYTES = 1 << 18
_PIECES_PER_SEQUENCE = 256


def _piece_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the offsets where byte-level pre-tokenisation always splits, regardless of context.

    It splits between an ASCII letter and an ASCII non-letter, and before a space followed by a
    visible character. Non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    is_letter = is_ascii_letter(data)
    is_visible = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == 0x20) & is_visible[1:]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class _PieceCache:
    """Fixed-size, direct-mapped cache of token ids for short text pieces; about 100 MB when full.

    Each piece maps to a single slot and evicts any existing entry. The key is the piece's raw
    bytes, so hash collisions cannot cause false hits.
    """

    SLOT_BITS, KEY_BYTES, MOST_IDS = 21, 24, 12

    def __init__(self, max_token_id: int):
        n_slots = 1 << self.SLOT_BITS
        self.keys = np.zeros((n_slots, self.KEY_BYTES // 8), np.uint64)
        self.counts = np.zeros(n_slots, np.uint8)
        self.ids = np.zeros(n_slots * self.MOST_IDS, np.min_scalar_type(max_token_id))
        # Keys are padded with the byte FF, which never occurs in UTF-8.
        padding_masks = np.triu(
            np.full((self.KEY_BYTES + 1, self.KEY_BYTES), 0xFF, np.uint8)
        )
        self._fillers = padding_masks.view(np.uint64)

    def find(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each piece's key, its slot, and whether it is a cache hit."""
        sizes = np.minimum(np.diff(bounds), self.KEY_BYTES)
        padded = np.concatenate((data, np.zeros(self.KEY_BYTES, np.uint8)))
        byte_windows = np.ndarray(len(data), f"V{self.KEY_BYTES}", padded, strides=(1,))
        keys = byte_windows[bounds[:-1], None].view(np.uint64) | self._fillers.take(
            sizes, axis=0
        )
        hashes = mix_hash(reduce(lambda acc, x: acc * STEP + x, keys.T))
        slots = (hashes >> np.uint64(64 - self.SLOT_BITS)).view(np.int64)
        diff_bits = reduce(np.bitwise_or, (self.keys.take(slots, axis=0) ^ keys).T)
        return keys, slots, (diff_bits == 0) & (sizes < self.KEY_BYTES)

    def store(
        self, keys: np.ndarray, slots: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ):
        """Cache the pieces with at most ``MOST_IDS`` token ids, keeping one piece per slot."""
        counts = np.diff(bounds)
        selected = np.flatnonzero(counts <= self.MOST_IDS)
        selected = selected[np.unique(slots[selected], return_index=True)[1]]
        slots, counts = slots[selected], counts[selected]
        self.keys[slots], self.counts[slots] = keys[selected], counts
        self.ids[concat_ranges(slots * self.MOST_IDS, counts)] = ids[
            concat_ranges(bounds[selected], counts)
        ]


class Encoder:
    """Produces the same ids as running the tokenizer on whole texts, without adding special tokens.

    Special-token strings in the input are treated as ordinary text. Most words in a corpus repeat,
    so for a plain byte-level tokenizer, texts are split at its pre-tokenisation boundaries and only
    cache misses are tokenized. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> "Encoder":
        """Load a tokenizer JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def __reduce__(self):
        return type(self), (self._definition,)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cuts_at_words(self) -> bool:
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )

    @property
    def highest_id(self) -> int:
        """The highest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    @cached_property
    def _cache(self) -> _PieceCache:
        return _PieceCache(self.highest_id)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, by id; byte-level tokens have one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(self.highest_id + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def _encode_each(self, inputs: list, **options) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        id_lists = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), sizes_to_bounds(
            [*map(len, id_lists)]
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces as pre-tokenized sequences and recover their bounds from token byte lengths.

        Falls back to encoding each piece separately if the vocabulary drops bytes or marks word ends.
        """
        piece_list = pieces.to_pylist()
        byte_bounds = utf8_bytes(pieces)[1]
        seq_len = _PIECES_PER_SEQUENCE
        sequences = [
            piece_list[i : i + seq_len] for i in range(0, len(piece_list), seq_len)
        ]
        ids, _ = self._encode_each(sequences, is_pretokenized=True)
        token_byte_bounds = sizes_to_bounds(self._token_bytes[ids])
        if token_byte_bounds[-1] != byte_bounds[-1]:
            return self._encode_each(piece_list)
        return ids, np.searchsorted(token_byte_bounds, byte_bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text bounds."""
        if not self._cuts_at_words:
            return self._encode_each(texts.to_pylist())
        data, text_bounds = utf8_bytes(texts)
        cache = self._cache
        piece_bounds = _piece_bounds(data, text_bounds)
        keys, slots, is_hit = cache.find(data, piece_bounds)

        misses = np.flatnonzero(~is_hit)
        pieces = pa.LargeStringArray.from_buffers(
            len(keys), pa.py_buffer(piece_bounds), pa.py_buffer(data)
        )
        new_pieces = pieces.take(misses).dictionary_encode()
        new_ids, new_bounds = self._encode_pieces(new_pieces.dictionary)
        dict_indices = new_pieces.indices.to_numpy()

        counts = cache.counts[slots].astype(np.int64)
        counts[misses] = new_counts = np.diff(new_bounds)[dict_indices]
        bounds = sizes_to_bounds(counts)
        ids = cache.ids.take(
            concat_ranges(slots * cache.MOST_IDS, counts), mode="clip"
        ).astype(np.uint32)
        ids[concat_ranges(bounds[misses], new_counts)] = new_ids[
            concat_ranges(new_bounds[dict_indices], new_counts)
        ]

        unique_misses = misses[np.unique(dict_indices, return_index=True)[1]]
        cache.store(keys[unique_misses], slots[unique_misses], new_ids, new_bounds)
        return ids, bounds[np.searchsorted(piece_bounds, text_bounds)]

    def encode_documents(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as ``encode`` does, appending ``eos_id`` to each."""
        ids, bounds = self.encode(texts)
        return np.insert(ids, bounds[1:], eos_id), sizes_to_bounds(np.diff(bounds) + 1)


def token_count(
    spark: SparkSession, encoder: Encoder, text_col: Column | str = "text"
) -> Column:
    """Count the tokens a text occupies in a token file, including the EOS token."""
    encoder_bc = spark.sparkContext.broadcast(encoder)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            np.diff(encoder_bc.value.encode(chunk)[1])
            for chunk in chunk_texts(texts, ENCODING_BYTES)
        ]
        return pa.array(np.concatenate(counts) + 1)

    return count_tokens(sanitise_text(text_col))
