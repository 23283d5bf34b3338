"""Tests for alignment against a reference Smith-Waterman and for benchmark leak detection."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    collect_doc_ids,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)
from windvane.llm import jobs
from windvane.llm.alignment import align
from windvane.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_leaks,
    screen_documents,
)
from windvane.llm.words import sizes_to_bounds

SEQUENCE = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def smith_waterman(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_word == passage_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def make_spans(sequences):
    sizes = np.array([len(sequence) for sequence in sequences])
    return np.concatenate(sequences), sizes_to_bounds(sizes)[:-1], sizes


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def embed_passage(seed, passage):
    return f"{prose(seed, 50)} {passage} {prose(seed + 1, 50)}"


@given(st.lists(st.tuples(SEQUENCE, SEQUENCE), min_size=1, max_size=6))
def test_alignment_scores_and_spans_match_smith_waterman(pairs):
    items, passages = zip(*pairs)
    for (item, passage), *alignment in zip(
        pairs, *align(make_spans(items), make_spans(passages))
    ):
        score, start, end = alignment
        assert score == smith_waterman(item, passage)
        if score:
            assert smith_waterman(item, passage[start:end]) == score
            assert smith_waterman(item, passage[start + 1 : end]) < score


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_detects_verbatim_and_edited_copies_without_false_positives(spark, block_bytes):
    item = prose(900, 40, "de")
    other_item = prose(901, 30, "de")
    words = item.split()
    texts = [
        embed_passage(0, item),
        embed_passage(2, " — ".join(words).title().replace("Ss", "ß")),
        embed_passage(4, replace_words(item, 4, seed=3)),
        embed_passage(
            6, " ".join(words[:12] + ["put", "in"] + words[12:30] + words[33:])
        ),
        embed_passage(8, " ".join(words[20:] + words[:20])),
        embed_passage(10, " ".join(words[5:11])),
        embed_passage(12, " ".join(sorted(words))),
        f"{item} {prose(14)} {other_item}",
        prose(15),
    ]
    benchmark_df = benchmark(
        spark, [(7, item), (8, other_item), (9, prose(902, 30, "de"))]
    )
    leaks_df = find_leaks(
        documents(spark, texts),
        benchmark_df,
        DecontaminationConfig(block_bytes=block_bytes),
    )
    assert sorted(leaks_df.collect()) == [
        (0, 7, 1.0, 50, 40),
        (1, 7, 1.0, 50, 40),
        (2, 7, (2 * 30 - 9) / 80, 50, 39),
        (3, 7, (2 * 37 - 5) / 80, 50, 39),
        (4, 7, 0.5, 70, 20),
        (7, 7, 1.0, 0, 40),
        (7, 8, 1.0, 160, 30),
    ]


def test_ignores_boilerplate_but_detects_widely_leaked_items(spark):
    boilerplate = "which of the following is"
    items = [f"{boilerplate} {prose(900 + n, 30, 'de')}" for n in range(20)]
    passages = [
        boilerplate,
        items[0],
        replace_words(items[1], 7),
        replace_words(items[0], 5),
    ]
    texts = [embed_passage(2 * n, passages[n // 40]) for n in range(121)]
    screened_df = screen_documents(
        documents(spark, texts), benchmark(spark, enumerate(items))
    )
    actual = [
        (row.contaminated, row.item_id)
        for row in screened_df.orderBy("doc_id").collect()
    ]
    assert actual == [(False, None)] * 40 + [(True, 0)] * 40 + [(True, 1)] * 40 + [
        (True, 0)
    ]


@pytest.mark.parametrize("copies", [21, 3_000])
def test_detects_edited_copy_regardless_of_document_frequency(spark, copies):
    item = prose(900, 40, "de")
    other_item = prose(901, 39, "de")
    # The edits are synthetic. The second copy preserves only one word trigram.
    single_seed_copy = " ".join(
        other_item.split()[:3] + replace_words(other_item, 3).split()[3:]
    )
    passages = [replace_words(item, 4, seed=3), single_seed_copy]
    docs = documents(
        spark, [embed_passage(2 * n, passages[n % 2]) for n in range(2 * copies)]
    )
    leaks_df = find_leaks(docs, benchmark(spark, enumerate([item, other_item])))
    expected = [(0, (2 * 30 - 9) / 80, 50, 39), (1, (2 * 27 - 12) / 78, 50, 39)]
    assert sorted(leaks_df.collect()) == [
        (n, *expected[n % 2]) for n in range(2 * copies)
    ]


def test_detects_copy_exactly_at_threshold_in_any_position(spark):
    words = prose(900, 40, "de").split()
    at_threshold = " ".join(words[5:18])
    too_short = " ".join(words[5:17])
    texts = [
        at_threshold,
        too_short,
        f"{prose(0)} {at_threshold}",
        f"{at_threshold} {prose(1)}",
        embed_passage(2, too_short),
    ]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, [(7, " ".join(words))])
    )
    assert sorted(leaks_df.select("doc_id", "score").collect()) == [
        (n, 26 / 80) for n in (0, 2, 3)
    ]


@pytest.mark.parametrize(
    "n_items, block_bytes", [(17, 1 << 20), (90, 16_000), (900, 1 << 20)]
)
def test_detects_passage_shared_by_many_items(spark, n_items, block_bytes):
    passage = prose(900, 50, "de")
    items = [f"{passage} {prose(n, 5, 'el')}" for n in range(n_items)]
    texts = [
        prose(0),
        embed_passage(2, items[5]),
        *(embed_passage(2 * n, passage) for n in range(2, 40)),
    ]
    input_dfs = documents(spark, texts), benchmark(spark, enumerate(items))
    config = DecontaminationConfig(block_bytes=block_bytes)
    assert sorted(screen_documents(*input_dfs, config).collect()) == [
        (0, False, 0, None, 0.0),
        (1, True, n_items, 5, 1.0),
        *((n, True, n_items, 0, 100 / 110) for n in range(2, 40)),
    ]
    assert collect_doc_ids(drop_contaminated(*input_dfs, config)) == [0]


def test_problem_variant_scores_match_smith_waterman(spark):
    def make_problem(number):
        return f"{prose(900, 9, 'de')} {number} {prose(901, 9, 'de')}".replace(".", "")

    items = [f"{make_problem(n)} {prose(n, n % 4, 'el')}" for n in range(30)]
    # The copies and their edits are synthetic.
    texts = [
        make_problem(77),
        *(replace_words(items[n], 4 + n % 5, seed=n) for n in range(30)),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(str.split, items)):
            raw_score = smith_waterman(item, text.split())
            if raw_score >= len(item) + len(item) % 2:
                expected.append((doc_id, item_id, raw_score / (2 * len(item))))
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, enumerate(items)))
    assert (
        sorted(leaks_df.select("doc_id", "item_id", "score").collect())
        == expected
        != []
    )


def test_detects_repetitive_item_in_long_repetitive_text(spark):
    benchmark_df = benchmark(spark, [(1, "la " * 1_500)])
    leaks_df = find_leaks(
        documents(spark, [embed_passage(0, "la " * 100_000), prose(2)]), benchmark_df
    )
    assert leaks_df.collect() == [(0, 1, 1.0, 50 + 100_000 - 1_500, 1_500)]


def test_counts_duplicate_items_without_join_explosion(spark):
    item = prose(900, 40, "de")
    duplicates_df = spark.range(5, 50_005).select(
        col("id").alias("item_id"), lit(item).alias("text")
    )
    contaminated_df = documents(spark, [embed_passage(2 * n, item) for n in range(200)])
    screened_df = screen_documents(contaminated_df, duplicates_df).drop("doc_id")
    assert screened_df.collect() == [(True, 50_000, 5, 1.0)] * 200
    leaks_df = find_leaks(
        contaminated_df.filter("doc_id = 0"), duplicates_df.filter("item_id < 8")
    )
    assert sorted(leaks_df.collect()) == [(0, n, 1.0, 50, 40) for n in (5, 6, 7)]


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    suffix = " ".join(prose(6, 60_000).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, suffix),
        (4, suffix),
        (None, prose(10)),
    ]
    benchmark_df = benchmark(spark, [*items, (5, prose(12)), (6, prose(8))])
    clean_df = drop_contaminated(edge_case_df, benchmark_df)
    assert clean_df.dtypes == edge_case_df.dtypes
    assert collect_doc_ids(clean_df) == [None, None, -(2**63), 1, 2, 3, 4, 5, 7, 9]

    screened_rows = screen_documents(edge_case_df, benchmark_df).collect()
    assert Counter(row.n_items for row in screened_rows) == {
        0: len(EDGE_CASE_ROWS) - 5,
        1: 5,
    }
    assert drop_contaminated(edge_case_df, benchmark_df.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )
    assert screen_documents(make_empty_documents(spark), benchmark_df).count() == 0


def test_job_flags_documents_containing_benchmark_items(spark, medium):
    items = pq.read_table(medium / "benchmark.parquet")["text"].to_pylist()
    rows = pq.read_table(medium / "documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: any(item in row["text"] for item in items) for row in rows
    }
    result_df = jobs.benchmark_leaks(spark, str(medium)).select(
        "doc_id", "contaminated"
    )
    assert dict(result_df.collect()) == expected and any(expected.values())
