"""Toxicity classifier trained by positive-unlabelled (PU) learning.

Positives are documents confirmed as toxic. Unlabelled text mixes both classes, with a known toxic
fraction ``prior``. The risk on negatives can therefore be estimated without negative labels: it is
the loss on unlabelled documents minus ``prior`` times that on positives. Overfitting drives this
estimate below zero, which triggers a correction (Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017).

The model is linear in the square-root term frequencies of *cues*: all words and word stems that are
over-represented in the positive documents relative to the whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, ln

from windvane.llm.frames import pin, sanitise_text
from windvane.llm.training import Adam, sample_texts, sigmoid
from windvane.llm.words import (
    HashIndex,
    Words,
    sizes_to_bounds,
    chunk_texts,
    count_hashes,
)

STEM_BYTES = 6
_COUNTED_BYTES = 2 << 20

# Minimum log-likelihood ratio of observed versus expected counts for a term to be a cue.
_MIN_LIKELIHOOD_RATIO = 4.0
# L2 and L1 regularisation strengths, in units of one document's loss.
_RIDGE, _LASSO = 1e-4, 5e-3

# Sparse matrix in COO format: row indices, column indices, values and the number of rows.
SparseFeatures = tuple[np.ndarray, np.ndarray, np.ndarray, int]


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash all words and the stems of long enough words; return the hashes and per-text bounds."""
    has_stem = words.lengths >= STEM_BYTES
    offsets = sizes_to_bounds(1 + has_stem)
    terms = np.empty(offsets[-1], np.uint64)
    terms[offsets[1:] - 1] = words.stems(STEM_BYTES)
    terms[offsets[:-1]] = words.hashes()
    return terms, offsets[words.bounds]


def _extract_cue_features(texts: pa.Array, cues: HashIndex) -> SparseFeatures:
    words = Words(texts)
    terms, bounds = _hash_terms(words)
    positions, cue_indices = cues.find(terms)
    rows = np.searchsorted(bounds, positions, "right") - 1
    packed_indices, counts = np.unique(rows << 32 | cue_indices, return_counts=True)
    rows, cue_indices = np.divmod(packed_indices, 1 << 32)
    return rows, cue_indices, np.sqrt(counts / np.diff(words.bounds)[rows]), len(texts)


def _margins(features: SparseFeatures, weights: np.ndarray, bias: float) -> np.ndarray:
    rows, columns, values, n_rows = features
    return bias + np.bincount(rows, values * weights[columns], minlength=n_rows)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with a non-negative weight per cue; ``bias`` is the margin without any cues."""

    cues: HashIndex
    weights: np.ndarray
    bias: float

    def score(self, text_col: Column | str = "text") -> Column:
        """Return each text's toxicity probability. Null and empty texts score as having no cues."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            feature_chunks = (
                _extract_cue_features(chunk, self.cues) for chunk in chunk_texts(texts)
            )
            margins = [
                _margins(features, self.weights, self.bias)
                for features in feature_chunks
            ]
            return pa.array(sigmoid(np.concatenate(margins)))

        return toxicity(sanitise_text(text_col))


def minimise_risk(
    positive: SparseFeatures,
    unlabelled: SparseFeatures,
    prior: float,
    n_features: int,
    n_steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk.

    The loss is the squared error of the predicted probability. It is bounded, as the risk estimator
    requires, and unlike the sigmoid loss it rewards calibration, not just correct classification.
    """
    weights = np.zeros(n_features)
    bias = np.array([np.log(prior / (1 - prior))])
    optimisers = Adam(weights), Adam(bias)
    pos_scale = prior / positive[3]
    unl_scale = 1 / unlabelled[3]

    for step in range(n_steps):
        pos_probs = sigmoid(_margins(positive, weights, bias[0]))
        unl_probs = sigmoid(_margins(unlabelled, weights, bias[0]))
        negative_class_risk = unl_scale * (unl_probs @ unl_probs) - pos_scale * (
            pos_probs @ pos_probs
        )
        if negative_class_risk >= 0:
            # For a positive with predicted probability p, loss(toxic) - loss(non-toxic) = 1 - 2p.
            pos_grads = -pos_scale
            unl_grads = unl_scale * unl_probs
        else:
            pos_grads = pos_scale * pos_probs
            unl_grads = -unl_scale * unl_probs
        pos_grads *= 2 * pos_probs * (1 - pos_probs)
        unl_grads *= 2 * unl_probs * (1 - unl_probs)

        gradient = unl_scale * (_RIDGE * weights + _LASSO)
        for (rows, columns, values, _), margin_grads in (
            (positive, pos_grads),
            (unlabelled, unl_grads),
        ):
            gradient += np.bincount(
                columns, values * margin_grads[rows], minlength=n_features
            )
        learning_rate = 1 - step / n_steps
        optimisers[0].step(learning_rate, gradient)
        optimisers[1].step(0.1 * learning_rate, pos_grads.sum() + unl_grads.sum())
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _term_counts(texts_df: DataFrame, count_col: str) -> DataFrame:
    """Return the document frequency of each ``term`` in ``count_col``."""

    def count_terms(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _COUNTED_BYTES):
                terms, counts = np.unique(
                    count_hashes(*_hash_terms(Words(chunk)))[0], return_counts=True
                )
                yield pa.record_batch({"term": terms.view(np.int64), "texts": counts})

    partial_counts_df = texts_df.mapInArrow(count_terms, "term long, texts long")
    return partial_counts_df.groupBy("term").agg(F.sum("texts").alias(count_col))


def _select_cues(toxic_df: DataFrame, corpus_df: DataFrame, prior: float) -> HashIndex:
    """Select all terms significantly over-represented in toxic texts, by a likelihood-ratio test.

    Each must occur in at least two sampled toxic texts, which bounds their number for any corpus.
    """
    observed = col("confirmed")
    total = col("total")
    expected = total * (toxic_df.count() / max(corpus_df.count(), 1))
    log_likelihood_ratio = observed * ln(observed / expected) - (observed - expected)
    is_overrepresented = (observed > 1) & (observed / expected >= (1 + 1 / prior) / 2)
    counts_df = _term_counts(toxic_df, "confirmed").join(
        _term_counts(corpus_df, "total"), "term"
    )
    cues_df = counts_df.filter(
        is_overrepresented & (log_likelihood_ratio >= _MIN_LIKELIHOOD_RATIO)
    )
    return HashIndex(
        cues_df.select("term").toArrow()["term"].to_numpy().view(np.uint64)
    )


def _collect_features(
    texts_df: DataFrame, cues: HashIndex, max_rows: int
) -> SparseFeatures:
    def extract_features(batches: Iterator[pa.RecordBatch]):
        for chunk in (
            chunk for batch in batches for chunk in chunk_texts(batch["text"])
        ):
            rows, columns, values, n_rows = _extract_cue_features(chunk, cues)
            bounds = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(bounds, array) for array in (columns, values)
            ]
            yield pa.record_batch(list_arrays, names=["columns", "values"])

    features_df = texts_df.mapInArrow(
        extract_features, "columns array<long>, values array<double>"
    )
    table = (
        features_df.limit(max_rows).sortWithinPartitions("columns", "values").toArrow()
    )
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    rows = columns.value_parent_indices().to_numpy()
    return rows, columns.flatten().to_numpy(), values.flatten().to_numpy(), len(table)


def fit_toxicity(
    documents_df: DataFrame,
    toxic_ids_df: DataFrame,
    prior: float,
    max_rows: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model from documents and the ``doc_id`` values of those confirmed as toxic.

    Cues are selected against the full corpus. The weights are fitted on at most ``max_rows``
    positive documents and ``max_rows`` unlabelled ones, sampled uniformly from all documents.

    Positive texts are deduplicated, and null ids are excluded from both samples. With no positive
    documents, or a prior of 0 or 1, every text scores the prior. Other columns are ignored.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share, from 0 to 1")
    text = sanitise_text().alias("text")
    clipped_prior = min(max(prior, 1e-9), 1 - 1e-9)
    toxic_df = sample_texts(documents_df, toxic_ids_df.select("doc_id"), max_rows, seed)
    toxic_df = pin(toxic_df.select(text).distinct(), "confirmed")
    if prior != clipped_prior or toxic_df.isEmpty():
        empty_index = HashIndex(np.empty(0, np.uint64))
        return ToxicityModel(
            empty_index, np.empty(0), np.log(clipped_prior / (1 - clipped_prior))
        )

    cues = _select_cues(toxic_df, documents_df.select(text), prior)
    unlabelled_df = sample_texts(
        documents_df, documents_df.select("doc_id"), max_rows, seed
    ).select(text)
    features = (
        _collect_features(df, cues, max_rows) for df in (toxic_df, unlabelled_df)
    )
    return ToxicityModel(cues, *minimise_risk(*features, prior, len(cues.keys)))
