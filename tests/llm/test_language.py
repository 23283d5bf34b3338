"""Tests for the language classifier's numerical correctness and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)
from windvane.llm import jobs
from windvane.llm.language import (
    WINDOW_BYTES,
    ByteNetwork,
    fit_language_model,
    identify_languages,
)


def corpus(spark, seeds, n_words):
    rows = [
        (seed, prose(seed, n_words, lang), lang, "web")
        for seed in seeds
        for lang in SYLLABLES
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def network(spark):
    return fit_language_model(corpus(spark, range(40), 80), steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.3, shape) for shape in ((4, 256, 5), (5, 3), 3)]
    windows = rng.integers(6, size=(4, WINDOW_BYTES)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1])

    def loss(params):
        probs = ByteNetwork(tuple("abc"), *params).window_chances(windows)
        return -np.log(probs[np.arange(4), labels]).mean()

    gradients = ByteNetwork(tuple("abc"), *weights).gradients(windows, labels)
    for index, gradient in enumerate(gradients):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = [
            weight + delta if n == index else weight for n, weight in enumerate(weights)
        ]
        assert loss(perturbed) - loss(weights) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_training_preserves_filter_widths(network):
    assert (
        network.taps.any(axis=1).sum(axis=0).tolist() == [2] * 16 + [3] * 16 + [4] * 16
    )


def test_identifies_language_of_short_unseen_texts(spark, network):
    rows = identify_languages(corpus(spark, range(100, 150), 6), network).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98


def test_windows_are_weighted_by_byte_length(network):
    english = prose(1, 2000)
    german = prose(2, 6000, "de")
    probs = dict(
        zip(network.languages, network.text_chances(pa.array([english + german]))[0])
    )
    en_fraction = len(english) / len((english + german).encode())
    assert probs == pytest.approx(
        {"en": en_fraction, "de": 1 - en_fraction, "el": 0}, abs=0.02
    )


def test_handles_edge_cases_and_empty_input(spark, network):
    edge_case_df = make_edge_case_documents(spark)
    empty_df = make_empty_documents(spark)
    result_df = identify_languages(
        edge_case_df.withColumn("score", lit("old")), network
    )
    assert result_df.dtypes == [
        *edge_case_df.dtypes,
        ("lang_pred", "string"),
        ("score", "double"),
    ]
    rows = result_df.collect()
    assert [row[-2:] for row in rows if row.doc_id in (1, 2, 3)] == [("und", 0.0)] * 3
    assert [row.lang_pred for row in rows if row.doc_id in (6, 8)] == ["en"] * 3

    assert fit_language_model(edge_case_df, steps=2).languages == ("de", "en")
    assert fit_language_model(empty_df) is None
    assert {
        row.lang_pred for row in identify_languages(edge_case_df, None).collect()
    } == {"und"}
    assert identify_languages(empty_df, network).count() == 0


def test_job_is_accurate_on_held_out_documents(spark, medium):
    labels = pq.read_table(
        medium / "documents.parquet", columns=["doc_id", "lang"]
    ).to_pandas()
    held_out = (
        jobs.document_languages(spark, str(medium))
        .toPandas()
        .merge(labels)
        .query("held_out")
    )
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() > 0.98
