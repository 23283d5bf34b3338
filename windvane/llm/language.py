"""Language identification with a small convolutional network on raw bytes.

Each text is split into fixed-length windows. Filters of several widths are convolved over each
window's one-hot bytes and max-pooled, and a softmax layer outputs language probabilities. A text's
probabilities are the mean over all its windows, weighted by byte count.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from windvane.llm.frames import pack_rows, unpack_rows, sanitise_text
from windvane.llm.training import Adam, bounded_sample
from windvane.llm.words import (
    sizes_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
    utf8_bytes,
)

UNDETERMINED = "und"
WINDOW_BYTES = 128

# Pads a text's last window. This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_WINDOWS_PER_BATCH = 512
_LETTER = r"\p{L}"


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a matrix of padded windows, with one row for each start and size."""
    padded = np.concatenate((data, np.zeros(WINDOW_BYTES, np.uint8)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= sizes[:, None]] = _PADDING
    return windows


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. ``taps[k, byte]`` holds each filter's weight for a byte at offset k.

    Narrower filters are zero-padded in their last taps, and the number of taps is even.
    """

    languages: tuple[str, ...]
    taps: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def _by_place(self, windows: np.ndarray) -> np.ndarray:
        """Transpose windows into columns and pad them so that a filter can start at every byte."""
        padding = (0, len(self.taps) - 1), (0, 0)
        return np.pad(windows.T, padding, constant_values=_PADDING).astype(
            np.intp, order="C"
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradients of the mean cross-entropy for ``taps``, ``output`` and ``bias``."""
        data = self._by_place(windows)
        n_filters = self.taps.shape[2]
        pooled = np.zeros((len(windows), n_filters), self.taps.dtype)
        max_positions = np.zeros(pooled.shape, np.intp)
        for pos in range(WINDOW_BYTES):
            response = sum(
                tap[data[pos + offset]] for offset, tap in enumerate(self.taps)
            )
            np.putmask(max_positions, response > pooled, pos)
            np.maximum(pooled, response, out=pooled)

        grad_logits = _softmax(pooled @ self.output + self.bias)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T * (pooled > 0)).ravel()
        grad_taps = np.empty_like(self.taps)
        for offset, grad in enumerate(grad_taps):
            byte = data[max_positions + offset, np.arange(len(windows))[:, None]]
            flat_idx = (byte * n_filters + np.arange(n_filters)).ravel()
            grad[:] = np.bincount(flat_idx, grad_pooled, minlength=grad.size).reshape(
                grad.shape
            )
        return grad_taps, pooled.T @ grad_logits, grad_logits.sum(axis=0)

    @cached_property
    def _pair_taps(self) -> list[np.ndarray]:
        """Lookup tables that sum two adjacent taps for every byte pair, halving the lookups."""
        pairs = zip(self.taps[::2], self.taps[1::2])
        return [
            (first[:, None] + second).reshape(1 << 16, -1) for first, second in pairs
        ]

    def window_chances(self, windows: np.ndarray) -> np.ndarray:
        """Predict language probabilities for each window."""
        data = self._by_place(windows)
        pairs = data[:-1] << 8 | data[1:]
        pooled, response, buffer = np.zeros(
            (3, len(windows), self.taps.shape[2]), self.taps.dtype
        )
        first_table, *other_tables = self._pair_taps
        for pos in range(WINDOW_BYTES):
            first_table.take(pairs[pos], axis=0, out=response, mode="clip")
            for step, table in enumerate(other_tables, start=1):
                response += table.take(
                    pairs[pos + 2 * step], axis=0, out=buffer, mode="clip"
                )
            np.maximum(pooled, response, out=pooled)
        return _softmax(pooled @ self.output + self.bias)

    def text_chances(self, texts: pa.Array) -> np.ndarray:
        """Predict language probabilities for each full text. Empty texts get all zeros."""
        data, bounds = utf8_bytes(texts)
        window_counts = -(-np.diff(bounds) // WINDOW_BYTES)
        text_idx = bounds_to_segment_ids(sizes_to_bounds(window_counts))
        starts = bounds[text_idx] + WINDOW_BYTES * concat_ranges(0, window_counts)
        sizes = np.minimum(bounds[text_idx + 1] - starts, WINDOW_BYTES)
        windows = _extract_windows(data, starts, sizes)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            np.add.at(
                totals,
                text_idx[batch],
                self.window_chances(windows[batch]) * sizes[batch, None],
            )
        return np.minimum(totals / np.maximum(np.diff(bounds), 1)[:, None], 1)


def train_network(
    texts: pa.Array,
    labels: list[str],
    widths: tuple[int, ...] = (2, 3, 4),
    filters_per_width: int = 16,
    steps: int = 300,
    batch_size: int = 128,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on the first window of each non-empty text.

    About half of each batch is randomly truncated so that the model also learns short texts.
    """
    rng = np.random.default_rng(seed)
    languages, class_ids = np.unique(labels, return_inverse=True)
    n_taps = max(widths) + max(widths) % 2
    tap_mask = (np.arange(n_taps)[:, None] < np.repeat(widths, filters_per_width))[
        :, None, :
    ]
    network = ByteNetwork(
        tuple(languages.tolist()),
        (rng.normal(0, 0.1, (n_taps, 256, tap_mask.shape[2])) * tap_mask).astype(
            np.float32
        ),
        rng.normal(0, 0.1, (tap_mask.shape[2], len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )

    data, bounds = utf8_bytes(texts)
    examples = _extract_windows(data, bounds[:-1], np.diff(bounds))
    optimizer = Adam(network.taps, network.output, network.bias)
    for step in range(steps):
        batch_idx = rng.integers(len(examples), size=batch_size)
        is_truncated = rng.random(batch_size) < 0.5
        sizes = np.where(
            is_truncated, WINDOW_BYTES ** rng.uniform(0.4, 1, batch_size), WINDOW_BYTES
        )
        windows = np.where(
            np.arange(WINDOW_BYTES) < sizes[:, None], examples[batch_idx], _PADDING
        )
        grad_taps, *other_grads = network.gradients(windows, class_ids[batch_idx])
        optimizer.step(0.03 * (1 - step / steps), grad_taps * tap_mask, *other_grads)
    return network


def fit_language_model(
    documents: DataFrame, max_rows: int = 20_000, seed: int = 0, **train_kwargs
) -> ByteNetwork | None:
    """Fit a model on ``text`` and ``lang``, forwarding ``train_kwargs`` to ``train_network``.

    Samples up to ``max_rows`` documents, roughly balanced by language, and one random window from
    each. Documents with a null language or no letters are skipped. Returns ``None`` if none remain.
    """
    text = sanitise_text()
    max_start = greatest(length(text) - WINDOW_BYTES, lit(0))
    start = pmod(xxhash64("doc_id", lit(seed)), max_start + 1).cast("int")
    valid_docs = documents.filter(col("lang").isNotNull() & text.rlike(_LETTER))
    excerpts = valid_docs.select(
        "doc_id", "lang", substring(text, start + 1, WINDOW_BYTES).alias("text")
    )
    sample = bounded_sample(excerpts, max_rows, seed, balance="lang").toArrow()
    if not len(sample):
        return None
    texts = sample["text"].combine_chunks()
    labels = sample["lang"].to_pylist()
    return train_network(texts, labels, seed=seed, **train_kwargs)


def identify_languages(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred``, each full text's most likely language, and ``score``, its probability.

    Ties are broken alphabetically. Texts that are null or contain no letters get ``und`` and 0,
    as do all texts if ``network`` is ``None``. Duplicate rows get the same result.
    """
    if network is None:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    broadcast_network = documents.sparkSession.sparkContext.broadcast(network)

    @arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        probs = broadcast_network.value.text_chances(texts)
        language = pa.array(broadcast_network.value.languages).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [language, probs.max(axis=1)], ["language", "score"]
        )

    scored = pack_rows(
        documents,
        best=predict_language(sanitise_text()),
        lettered=sanitise_text().rlike(_LETTER),
    )
    prediction = col("best")
    has_letters = col("lettered")
    output_cols = {
        "lang_pred": when(has_letters, prediction["language"]).otherwise(UNDETERMINED),
        "score": when(has_letters, prediction["score"]).otherwise(0.0),
    }
    return unpack_rows(scored.withColumns(output_cols), *output_cols)
