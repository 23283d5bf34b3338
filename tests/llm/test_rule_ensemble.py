"""Tests for tree-derived rules, their lasso weights and compilation to a Spark column."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)
from windvane.llm import jobs
from windvane.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    fit_lasso_logistic,
)
from windvane.llm.training import bounded_sample, sigmoid


def test_lasso_converges_and_zeroes_noise_weights():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 12)) < 0.4
    labels = (
        rng.random(2000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(float)
    weights, bias = fit_lasso_logistic(features, labels, np.full(12, 0.02))
    errors = sigmoid(features @ weights + bias) - labels
    gradient = errors @ features / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [*gradient[:2], errors.mean()] == pytest.approx([-0.02, 0.02, 0], abs=1e-4)
    assert np.abs(gradient[2:]).max() <= 0.02


def test_rules_compile_to_built_in_functions(spark, capsys):
    is_short = Condition("n_words", False, 2)
    is_mostly_uppercase = Condition("capital_share", True, 0.5)
    model = RuleEnsemble(
        1.0, {(is_short,): -1.0, (is_short, is_mostly_uppercase): -2.0}
    )
    scored_df = model.score(documents(spark, ["a b c", "A b", "A B", None]))
    expected = sigmoid(np.array([1, 0, -2, 0]))
    assert [row.score for row in scored_df.collect()] == pytest.approx(expected)
    assert str(model).splitlines()[1] == "-2.00 if n_words <= 2 and capital_share > 0.5"
    scored_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_learns_conjunction_with_few_rules(spark):
    """Only documents that are both long and uppercase are labelled low quality."""
    texts = [prose(n, 30 + n % 7 + 100 * (n % 2)) for n in range(400)]
    corpus_df = documents(
        spark, (t.upper() if n % 4 > 1 else t for n, t in enumerate(texts))
    )
    labels_df = corpus_df.withColumn("label", (col("doc_id") % 4 != 3).cast("int"))
    model = fit_rule_ensemble(corpus_df, labels_df.where("doc_id < 300"))
    assert len(model.weights) <= 6
    held_out = model.score(labels_df.where("doc_id >= 300")).collect()
    assert all(abs(row.score - row.label) < 0.3 for row in held_out)


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    empty_df = make_empty_documents(spark)
    labels_df = edge_case_df.withColumn("label", (length("text") > 99).cast("int"))
    scored_df = fit_rule_ensemble(edge_case_df, labels_df).score(
        edge_case_df.withColumn("score", lit("old"))
    )
    assert scored_df.dtypes == [*edge_case_df.dtypes, ("score", "double")]
    assert [0 < row.score < 1 for row in scored_df.collect()] == [True] * len(
        EDGE_CASE_ROWS
    )

    untrained = fit_rule_ensemble(empty_df, labels_df)
    assert untrained == RuleEnsemble(0.0, {}) and untrained.score(empty_df).count() == 0


def test_samples_are_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).select(
        col("id").alias("doc_id"), (col("id") < 20).alias("rare")
    )
    sample = bounded_sample(df, 100, seed=1, balance="rare").collect()
    assert 80 < len(sample) <= 100 and sum(row.rare for row in sample) == 20
    assert (
        bounded_sample(df.repartition(7), 100, seed=1, balance="rare").collect()
        == sample
    )
    assert bounded_sample(df, 5000, seed=1).count() == 5000


def test_job_is_accurate_on_held_out_documents(spark, medium):
    scored_pdf = jobs.quality_scores(spark, str(medium)).toPandas()
    held_out_pdf = scored_pdf.merge(
        pq.read_table(medium / "labels.parquet").to_pandas()
    ).query("held_out")
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9
