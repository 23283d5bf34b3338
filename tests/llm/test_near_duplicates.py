"""Tests for MinHash signatures, bitmaps and duplicate groups against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    collect_doc_ids,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)
from windvane.llm import jobs, near_duplicates
from windvane.llm.bag_minhash import Bags, find_candidate_pairs
from windvane.llm.near_duplicates import (
    MatchingConfig,
    drop_near_duplicates,
    find_groups,
)


def count_shingles(text, size=5):
    words = re.findall(r"[^ \t-\r]+", text.lower())
    return Counter(
        tuple(words[n : n + size]) for n in range(max(len(words) - size + 1, 1))
    )


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def reference_groups(texts):
    """Return the lowest index in each text's connected component by comparing all pairs."""
    bags, group_ids = [count_shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if group_ids[a] != group_ids[b] and weighted_jaccard(bags[a], bags[b]) >= 0.8:
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return group_ids


def make_overlapping_texts():
    """Build near duplicates around the threshold, a chain, a clique and texts sharing a passage."""
    rng = random.Random(3)
    base = prose(1, 200)
    passage = prose(2, 60)
    texts = [
        base,
        base.upper(),
        *(replace_words(base, rng.randint(25, 90), n) for n in range(50)),
    ]
    chain = prose(3, 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{prose(4)} {n}" for n in range(60)] + [prose(5)] * 30
    texts += [f"{prose(100 + n, rng.randint(3, 30))} {passage}" for n in range(70)]
    texts += [prose(200 + n) for n in range(20)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "pair",
    [
        ("a", "a a a"),
        ("a " * 100, "a " * 130),
        ("a a a a a b", "a b b b b b"),
        ("a " * 37 + "b c", "a " * 21 + "c d"),
        (prose(1, 900), replace_words(prose(1, 900), 4)),
        ("a", "b"),
    ],
    ids=range(6),
)
def test_signature_agreement_estimates_weighted_jaccard(pair):
    left, right = Bags(pa.array(pair), 1).signatures(8192)
    expected = weighted_jaccard(*(count_shingles(text, 1) for text in pair))
    assert (left == right).mean() == pytest.approx(expected, abs=4 * 0.5 / 8192**0.5)
    assert (
        Bags(pa.array(pair), 1).similarities(Bags(pa.array(pair[::-1]), 1))[0]
        == expected
    )


def test_signatures_are_independent_of_batching():
    texts = ["one", "", "a b " * 40, prose(1), prose(2, 30_000)]
    unbatched = [Bags(pa.array([text]), 5).signatures(160)[0] for text in texts]
    assert np.array_equal(Bags(pa.array(texts), 5).signatures(160), unbatched)


def test_bitmaps_prune_dissimilar_pairs_without_false_negatives():
    texts = sorted(
        set(make_overlapping_texts()), key=lambda text: count_shingles(text).total()
    )
    bags = Bags(pa.array(texts), 5)
    shingles = [count_shingles(text) for text in texts]
    candidates = find_candidate_pairs(
        np.arange(len(texts)), bags.sizes, bags.bitmaps(), 0.8
    )
    candidate_pairs = {(a, b) for a, neighbors, _ in candidates for b in neighbors}
    similarities = {
        (a, b): weighted_jaccard(shingles[a], shingles[b])
        for a, b in combinations(range(len(texts)), 2)
    }
    assert {
        pair for pair in similarities if similarities[pair] >= 0.8
    } <= candidate_pairs
    assert min(similarities[pair] for pair in candidate_pairs) > 0.65


@pytest.mark.parametrize("block", [512, 2])
def test_groups_match_brute_force_regardless_of_block_size(spark, block):
    texts = make_overlapping_texts()
    groups = reference_groups(texts)
    expected = [
        (n, group, groups.count(group), n != group) for n, group in enumerate(groups)
    ]
    assert (
        sorted(
            find_groups(documents(spark, texts), MatchingConfig(block=block)).collect()
        )
        == expected
    )


def make_templated_texts(suffix_lengths):
    """Build texts with a long shared prefix and unique suffixes of the given word counts."""
    suffixes = (
        " ".join(f"w{n}x{k}" for k in range(size))
        for n, size in enumerate(suffix_lengths)
    )
    return [f"{prose(1, 124)} {suffix}" for suffix in suffixes]


def test_dissimilar_templated_texts_are_grouped_through_shorter_variant(spark):
    # With 120 shared shingles, two texts match if their suffixes total at most 30 words.
    texts = make_templated_texts([12, 15, 15, *[16, 17, 18, 19, 24, 30, 31] * 8])
    groups = reference_groups(texts)
    assert groups.count(0) == 27
    groups_df = find_groups(documents(spark, texts), MatchingConfig(block=2)).orderBy(
        "doc_id"
    )
    assert [row.group_id for row in groups_df.collect()] == groups


def test_skips_pairwise_comparison_for_oversized_bucket_of_unmatchable_texts(
    spark, monkeypatch
):
    config = MatchingConfig(block=8)
    original_tiled = near_duplicates._GroupMerger._tiled
    oversized_counts = []

    def spy_tiled(merger, members):
        oversized_counts.append(members.filter(config.is_crowded()).count())
        return original_tiled(merger, members)

    monkeypatch.setattr(near_duplicates._GroupMerger, "_tiled", spy_tiled)
    groups_df = find_groups(
        documents(spark, make_templated_texts([15, 15] + [18] * 300)), config
    )
    assert collect_doc_ids(groups_df.filter("group_size > 1")) == [0, 1]
    assert not any(oversized_counts)


def test_similarity_uses_shingle_counts_and_inclusive_threshold(spark):
    words = [f"w{n}" for n in range(200)]
    texts = [
        words[:54],
        words[:44],
        words[100:154],
        words[100:143],
        ["a"] * 50,
        ["a"] * 200,
    ]
    groups_df = find_groups(documents(spark, map(" ".join, texts))).orderBy("doc_id")
    assert [row.group_id for row in groups_df.collect()] == [0, 0, 2, 3, 4, 5]


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    groups = find_groups(edge_case_df).collect()
    assert len(groups) == len(EDGE_CASE_ROWS)
    assert Counter(tuple(row) for row in groups if row.group_size > 1) == {
        (1, 1, 3, False): 1,
        (2, 1, 3, True): 1,
        (None, 1, 3, True): 1,
        (8, 8, 2, False): 2,
    }
    deduplicated_df = drop_near_duplicates(edge_case_df)
    assert deduplicated_df.dtypes == edge_case_df.dtypes
    assert collect_doc_ids(deduplicated_df) == [
        None,
        None,
        -(2**63),
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
    ]
    assert find_groups(make_empty_documents(spark)).count() == 0


def test_job_groups_match_brute_force(spark, small):
    texts = (
        pq.read_table(small / "documents.parquet").sort_by("doc_id")["text"].to_pylist()
    )
    rows = sorted(jobs.duplicate_groups(spark, str(small)).collect())
    assert [row.group_id for row in rows] == [
        rows[n].doc_id for n in reference_groups(texts)
    ]


def test_retiles_only_nodes_with_unverified_pairs(spark, monkeypatch):
    original_tiled = near_duplicates._GroupMerger._tiled
    nodes_per_pass = []

    def spy_tiled(merger, members):
        nodes_per_pass.append(members.select("node").distinct().count())
        return original_tiled(merger, members)

    monkeypatch.setattr(near_duplicates._GroupMerger, "_tiled", spy_tiled)
    # Bitmaps prune the longer texts but not all shorter pairs, which fall just below the threshold.
    groups_df = find_groups(
        documents(spark, make_templated_texts([16] * 150 + [40] * 200))
    )
    assert groups_df.filter("group_size = 1").count() == 350
    assert nodes_per_pass == [350, 150]
