"""Tests for token budget allocation against exact fractions and for per-leaf prefix sampling."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql.functions import length

from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_doc_ids,
    make_empty_documents,
    make_edge_case_documents,
)
from windvane.llm import jobs, recipe
from windvane.llm.mixing import (
    Level,
    Mixture,
    allocate_leaf_budgets,
    mix_documents,
    plan_mixture,
)


def compute_budgets(spark, supplies, mixture):
    rows = [(list(path), supply) for path, supply in supplies.items()]
    leaves_df = spark.createDataFrame(rows, "path array<string>, supply long")
    return {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(leaves_df, mixture).collect()
    }


def reference_budgets(capacities, levels, budget, depth=0):
    """Recursively allocate a budget by weight, redistributing excess to children below capacity."""
    if depth == len(levels):
        return dict.fromkeys(capacities, budget)
    children = defaultdict(dict)
    for path, capacity in capacities.items():
        children[path[depth]][path] = capacity
    limits = {name: sum(leaves.values()) for name, leaves in children.items()}
    allocated = Counter()
    while (remaining := budget - allocated.total()) and (
        eligible := [n for n in limits if allocated[n] < limits[n]]
    ):
        weights = {
            name: Fraction(levels[depth].weights.get(name, 1)) for name in eligible
        }
        for name in eligible:
            share = remaining * weights[name] / sum(weights.values())
            allocated[name] = min(limits[name], allocated[name] + share)
    child_budgets = (
        reference_budgets(children[name], levels, allocated[name], depth + 1)
        for name in children
    )
    return {path: share for budgets in child_budgets for path, share in budgets.items()}


def test_shortfall_is_redistributed_within_parent_first(spark):
    mixture = Mixture((Level("lang"), Level("source")), tokens=400, max_epochs=1)
    supplies = {("de", "a"): 20, ("de", "b"): 999, ("en", "a"): 999, ("en", "b"): 999}
    assert compute_budgets(spark, supplies, mixture) == dict(
        zip(supplies, [20, 180, 100, 100])
    )
    supplies["de", "b"] = 80
    assert compute_budgets(spark, supplies, mixture) == dict(
        zip(supplies, [20, 80, 150, 150])
    )


@pytest.mark.parametrize("tokens", [1, 10**13 + 1, 10**15])
def test_budgets_match_exact_shares_within_rounding(spark, tokens):
    rng = random.Random(tokens)
    names = ["a", "b", None]
    levels = tuple(Level(name, {"a": 5, None: 2}) for name in "xyz")
    paths = [
        (x, y, z) for x in names for y in names for z in names if rng.random() < 0.8
    ]
    supplies = {path: 2 * int(10 ** rng.uniform(9, 12.5)) for path in paths}
    actual = compute_budgets(spark, supplies, Mixture(levels, tokens, max_epochs=1.5))
    expected = reference_budgets(
        {path: n * 3 // 2 for path, n in supplies.items()}, levels, tokens
    )
    assert sum(actual.values()) == sum(expected.values())
    assert all(abs(actual[path] - expected[path]) < len(levels) for path in paths)


def test_path_weight_overrides_value_weight_and_zero_excludes_node(spark):
    levels = (Level("lang"), Level("source", {"a": 3, ("en", "a"): 0, "c": 0}))
    supplies = dict.fromkeys(
        [("de", "a"), ("de", "b"), ("en", "a"), ("en", "b"), ("fr", "c")], 99
    )
    actual = compute_budgets(spark, supplies, Mixture(levels, tokens=80))
    assert actual == {("de", "a"): 30, ("de", "b"): 10, ("en", "b"): 40}


def test_leaves_sample_prefix_of_deterministically_shuffled_epochs(spark, settings):
    rows = [
        (n, "x" * (1 + n % 9), "en", "rare" if n < 20 else "hot") for n in range(300)
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    n_tokens = length("text")
    mixture = Mixture((Level("source"),), tokens=500, max_epochs=3)
    plan = plan_mixture(docs, mixture, n_tokens).orderBy("start").collect()

    for source in ("rare", "hot"):
        samples = [row for row in plan if row.source == source]
        assert [row.start for row in samples] == [0] + [
            r.start + r.n_tokens for r in samples[:-1]
        ]
        assert samples[-1].start < 250 <= samples[-1].start + samples[-1].n_tokens
    epochs = [
        [r.doc_id for r in plan if (r.source, r.epoch) == ("rare", n)] for n in range(3)
    ]
    assert (
        sorted(epochs[0]) == sorted(epochs[1]) == list(range(20))
        and epochs[0] != epochs[1]
    )
    assert 0 < len(set(epochs[2])) == len(epochs[2]) < 20

    with settings({"spark.sql.shuffle.partitions": "11"}):
        larger_plan = plan_mixture(
            docs.repartition(7), replace(mixture, tokens=540), n_tokens
        ).collect()
    assert {row[:4] for row in plan} < {row[:4] for row in larger_plan}
    assert set(plan_mixture(docs, replace(mixture, seed=1), n_tokens).collect()) != set(
        plan
    )
    assert collect_doc_ids(mix_documents(docs, mixture, n_tokens)) == sorted(
        row.doc_id for row in plan
    )


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    full_mixture = Mixture((Level("lang"), Level("source")), 10**9)
    mixed_df = mix_documents(edge_case_df, full_mixture, length("text"))
    assert mixed_df.dtypes == edge_case_df.dtypes
    sample_counts = Counter(row[:4] for row in mixed_df.collect())
    assert sample_counts == Counter(2 * [row for row in EDGE_CASE_ROWS if row[1]])
    assert (
        plan_mixture(
            make_empty_documents(spark), recipe.build_mixture(), length("text")
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="negative"):
        Level("lang", {"en": -1})


def test_job_output_matches_domain_weights(spark, medium):
    tokens = (
        jobs.source_mixture(spark, str(medium))
        .toPandas()
        .groupby("domain")
        .n_tokens.sum()
    )
    assert dict(100 * tokens / tokens.sum()) == pytest.approx(
        recipe.DOMAIN_WEIGHTS, abs=2
    )
