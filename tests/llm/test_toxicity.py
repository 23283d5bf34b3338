"""Tests for the positive-unlabelled (PU) toxicity classifier, evaluated on held-out documents."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests.llm.texts import (
    documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)
from windvane.llm import jobs
from windvane.llm.corpus import in_fold
from windvane.llm.toxicity import fit_toxicity

# Synthetic placeholders for real insults.
INSULTS = ["zorgle", "quixbat", "blurf", "snarkwit", "grubbix"]


def insulting(seed, words=120):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for index in rng.sample(range(words), max(words // 40, 1)):
        tokens[index] = rng.choice(INSULTS)
    return " ".join(tokens)


def collect_scores(model, df):
    return [row[0] for row in df.select(model.score()).collect()]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a 20% toxic corpus with only a third of the toxic documents labelled."""
    corpus_df = documents(
        spark, (prose(n) if n % 5 else insulting(n) for n in range(600))
    )
    return fit_toxicity(corpus_df, corpus_df.where("doc_id % 15 = 0"), prior=0.2)


def test_detects_unlabelled_toxic_documents(spark, model):
    assert (
        min(collect_scores(model, documents(spark, map(insulting, range(5, 900, 15)))))
        > 0.5
    )
    assert (
        max(collect_scores(model, documents(spark, map(prose, range(900, 990))))) < 0.3
    )


def test_detects_toxicity_late_in_long_texts_and_in_inflected_words(spark, model):
    clean = prose(1, 20_000)
    inflected = insulting(2).replace("snarkwit", "Snarkwits!")
    texts = [
        clean,
        f"{clean} {insulting(3, 20_000)}",
        inflected.replace("grubbix", "grubbixen"),
    ]
    assert [
        score > 0.3 for score in collect_scores(model, documents(spark, texts))
    ] == [False, True, True]


def test_low_resource_language_features_are_retained_alongside_stronger_features(spark):
    def make_text(n):
        if n % 5:
            return prose(n, lang="el" if n % 50 < 5 else "en")
        # Synthetic insults: 600 for the high-resource language and five for the low-resource one.
        if n % 50:
            term_ids = random.Random(n).sample(range(600), 200)
            return " ".join([prose(n), *(f"q{term_id}" for term_id in term_ids)])
        return " ".join([prose(n, lang="el"), *INSULTS])

    corpus_df = documents(spark, map(make_text, range(1_000)))
    model = fit_toxicity(corpus_df, corpus_df.where("doc_id % 15 = 0"), prior=0.2)
    held_out_seeds = range(1_000, 1_500)
    scores = collect_scores(model, documents(spark, map(make_text, held_out_seeds)))
    assert [n for n, score in zip(held_out_seeds, scores) if score > 0.3] == list(
        held_out_seeds[::5]
    )


def test_handles_edge_cases_and_empty_input(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    empty_df = make_empty_documents(spark)
    scores = collect_scores(model, edge_case_df)
    assert scores[0] == scores[1] == min(scores) and 0 < max(scores) < 0.3
    assert all(
        0 <= score <= 1
        for score in collect_scores(
            fit_toxicity(edge_case_df, edge_case_df, 0.5, max_rows=9), edge_case_df
        )
    )
    assert collect_scores(
        fit_toxicity(empty_df, empty_df, 0.25), edge_case_df
    ) == pytest.approx([0.25] * len(scores))
    assert collect_scores(model, empty_df) == []


def test_job_is_accurate_without_held_out_label_leakage(spark, medium, tmp_path):
    scored_pdf = jobs.toxicity_scores(spark, str(medium)).orderBy("doc_id").toPandas()
    held_out_pdf = scored_pdf.merge(
        pq.read_table(medium / "labels.parquet").to_pandas()
    ).query("held_out")
    assert held_out_pdf.query("predicted == 1").toxic.mean() > 0.85
    assert held_out_pdf.query("toxic == 1").predicted.mean() > 0.6

    flipped_label = when(in_fold(2, 4), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = spark.read.parquet(str(medium / "labels.parquet")).withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(medium / "documents.parquet")
    assert (
        jobs.toxicity_scores(spark, str(tmp_path))
        .orderBy("doc_id")
        .toPandas()
        .equals(scored_pdf)
    )
