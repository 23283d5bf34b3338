"""Tests for text statistics and outlier thresholds per language and source."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    collect_doc_ids,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)
from windvane.llm import jobs
from windvane.llm.quality_rules import (
    QualityRules,
    Signal,
    fences,
    evaluate_documents,
    drop_low_quality,
    measure_documents,
    build_sketches,
)
from windvane.llm.text_statistics import compute_text_counts

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    split_words = re.compile(r"[^ \t\n\v\f\r]+").findall
    words = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def with_symbols(text: str, interval: int) -> str:
    return " ".join(
        word + "#" * (n % interval == 0) for n, word in enumerate(text.split(" "))
    )


def test_text_counts_match_python_reference(spark):
    rng = random.Random(1)
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        "a " * 8,
        "a " * 9,
        "a\r\na\na\n \n \n",
        "b " * 30_000,
    ]
    fragments = ["a ", "b ", "é\n", "#\v"]
    texts += ["".join(rng.choices(fragments, [9, 3, 2, 1], k=n)) for n in range(99)]
    counts_df = compute_text_counts(
        documents(spark, texts), doc_id=col("doc_id")
    ).orderBy("doc_id")
    assert counts_df.select(*COUNTS).collect() == [plain_counts(text) for text in texts]


def test_line_echo_word_and_character_counts(spark):
    counts = compute_text_counts(documents(spark, ["Él él él 12\n\nÉL, x"])).first()
    assert (counts.n_lines, counts.n_echo_words) == (2, 1)
    assert (counts.n_capitals, counts.n_non_letters) == (3, 3)


def test_base_rules_at_boundary_values(spark):
    def make_text(n_repeated, n_words):
        return " ".join(
            f"w{n}" for n in [*range(n_words - n_repeated), *range(n_repeated)]
        )

    texts = [make_text(0, 19), make_text(0, 20), make_text(15, 100), make_text(15, 99)]
    metrics_df = measure_documents(documents(spark, texts)).orderBy("key.doc_id")
    assert [row.base_failed for row in metrics_df.collect()] == [
        True,
        False,
        False,
        True,
    ]


def test_outlier_thresholds_depend_on_source(spark):
    symbol_text = with_symbols(prose(0), 3)
    rows = [(n, prose(n), "en", "books") for n in range(10, 260)]
    rows += [
        (n, with_symbols(prose(n), 2 + n % 3), "en", "code") for n in range(300, 360)
    ]
    rows += [
        (1, symbol_text, "en", "books"),
        (2, symbol_text, "en", "code"),
        (3, symbol_text, "en", "tiny"),
    ]
    verdicts_df = evaluate_documents(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    # The "tiny" source has too few documents, so it falls back to language-level thresholds.
    rejected = verdicts_df.where("NOT kept").select("doc_id", "reason").collect()
    assert sorted(rejected) == [(1, "symbols_per_word"), (3, "symbols_per_word")]


def test_merged_sketches_estimate_quartiles_within_one_percent(spark):
    rules = QualityRules(signals=(Signal("word_length", 0, two_sided=True),), reach=0)
    texts = [prose(n, 25) for n in range(201)]
    metrics_df = measure_documents(documents(spark, texts), rules).cache()
    sketches = (
        build_sketches(metrics_df.where(f"key.doc_id % 2 = {parity}"), rules)
        for parity in (0, 1)
    )
    merged_fences = fences(next(sketches).union(next(sketches)), rules).collect()
    assert merged_fences == fences(build_sketches(metrics_df, rules), rules).collect()

    lengths = [plain_counts(text)[1] / 25 for text in texts]
    exact_quartiles = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert tuple(merged_fences[0].fences.word_length) == pytest.approx(
        exact_quartiles, rel=0.0101
    )


def test_outlier_thresholds_include_historical_sketches(spark):
    low_quality_df = documents(spark, [with_symbols(prose(0), 1)])
    historical_sketches_df = build_sketches(
        measure_documents(documents(spark, map(prose, range(9))))
    )
    assert collect_doc_ids(drop_low_quality(low_quality_df)) == [0]
    assert (
        collect_doc_ids(
            drop_low_quality(low_quality_df, earlier=historical_sketches_df)
        )
        == []
    )


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    filtered_df = drop_low_quality(edge_case_df)
    assert filtered_df.dtypes == edge_case_df.dtypes
    assert collect_doc_ids(filtered_df) == [None, None, -(2**63), 6, 8, 8, 9, 9]
    assert evaluate_documents(edge_case_df).count() == len(EDGE_CASE_ROWS)
    assert evaluate_documents(make_empty_documents(spark)).count() == 0


def test_query_plans_have_no_python_udfs_or_rdd_scans(spark, small, capsys):
    corpus_df = spark.read.parquet(str(small / "documents.parquet"))
    for df in (
        fences(build_sketches(measure_documents(corpus_df))),
        drop_low_quality(corpus_df),
    ):
        df.explain()
    assert not re.search(
        r"EvalPython|InPandas|InArrow|ExistingRDD", capsys.readouterr().out
    )


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, medium):
    verdicts_pdf = (
        jobs.quality_verdicts(spark, str(medium)).toPandas().sort_values("doc_id")
    )
    texts = (
        pq.read_table(medium / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert list(verdicts_pdf[COUNTS].itertuples(index=False)) == [
        *map(plain_counts, texts)
    ]

    labelled_pdf = verdicts_pdf.merge(
        pq.read_table(medium / "labels.parquet").to_pandas()
    )
    assert labelled_pdf.query("quality == 1 and not base_failed").kept.mean() > 0.99
    assert labelled_pdf.query("quality == 0").kept.mean() < 0.02


def test_job_matches_reference_sql(spark, medium, tmp_path):
    corpus_df = spark.read.parquet(str(medium / "documents.parquet")).drop("n_chars")
    edge_case_rows = [(-n, *row[1:]) for n, row in enumerate(EDGE_CASE_ROWS, start=1)]
    corpus_df = corpus_df.union(spark.createDataFrame(edge_case_rows, DOCUMENTS_SCHEMA))
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs.quality_verdicts_sql()).fetchall()
    assert sorted(jobs.quality_verdicts(spark, str(tmp_path)).collect()) == sorted(
        expected
    )
