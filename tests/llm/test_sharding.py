"""Tests for consistent hashing: balanced shards, clockwise overflow and limited data movement."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit, when, xxhash64

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
)
from windvane.llm import jobs
from windvane.llm.sharding import HashRing, assign_shards, write_shards


def make_documents(spark, count):
    return spark.range(count).toDF("doc_id")


def check_and_count_shards(rows, n_shards):
    """Assert that each shard's slots are contiguous from 0 and return the row count per shard."""
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert slots_by_shard == [list(range(len(slots))) for slots in slots_by_shard]
    assert sum(map(len, slots_by_shard)) == len(rows)
    return [len(slots) for slots in slots_by_shard]


@given(
    st.dictionaries(st.integers(0, 39), st.integers(1, 50)),
    st.sampled_from([0, 0.1, 9]),
)
def test_routing_skips_only_full_shards(rows_per_vnode, slack):
    ring = HashRing(5, virtual_nodes=4)
    routes = ring.routes(rows_per_vnode, slack)
    assigned_counts = Counter()
    shard_sizes = Counter()
    for vnode, offset, n_rows, shard, first_slot in routes:
        assert (offset, first_slot) == (assigned_counts[vnode], shard_sizes[shard])
        assigned_counts[vnode] += n_rows
        shard_sizes[shard] += n_rows
    capacities = ring.capacities(sum(rows_per_vnode.values()), slack)
    assert assigned_counts == rows_per_vnode and all(
        shard_sizes[shard] <= capacities[shard] for shard in shard_sizes
    )
    for vnode, _, _, shard, _ in routes:
        probe_order = (ring.owners * 3)[vnode:]
        assert all(
            shard_sizes[skipped] == capacities[skipped]
            for skipped in probe_order[: probe_order.index(shard)]
        )


def test_matches_standard_consistent_hashing_with_spare_capacity(spark):
    ring = HashRing(7)
    df = make_documents(spark, 500).withColumn("hash", xxhash64("doc_id"))
    for row in assign_shards(df, ring, slack=7).collect():
        assert row.shard == ring.owners[np.argmax(ring.points >= row.hash)]


def test_adding_shard_moves_few_rows_and_repartitioning_moves_none(spark, settings):
    before, after = (
        assign_shards(make_documents(spark, 6001), HashRing(n)).collect()
        for n in (10, 11)
    )
    assert set(check_and_count_shards(before, 10)) == {600, 601} and set(
        check_and_count_shards(after, 11)
    ) == {545, 546}
    moved = {row[:2] for row in after} - {row[:2] for row in before}
    assert len(moved) < 6001 * 2 / 11

    with settings({"spark.sql.shuffle.partitions": "17"}):
        repartitioned = assign_shards(
            make_documents(spark, 6001).repartition(5), HashRing(10)
        ).collect()
    assert sorted(repartitioned) == sorted(before)


def test_hot_key_overflows_and_small_groups_stay_colocated(spark):
    group_key = when(col("doc_id") < 100, col("doc_id") % 20).otherwise(col("doc_id"))
    rows = assign_shards(
        make_documents(spark, 900), HashRing(9), key=group_key
    ).collect()
    assert len({(row.doc_id % 20, row.shard) for row in rows if row.doc_id < 100}) == 20

    rows = assign_shards(
        make_documents(spark, 900), HashRing(9), greatest("doc_id", lit(299))
    ).collect()
    assert check_and_count_shards(rows, 9) == [100] * 9
    assert len({row.shard for row in rows if row.doc_id < 300}) == 3


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    sharded_df = assign_shards(
        edge_case_df.withColumn("Slot", lit("old")), HashRing(40), key="text"
    )
    assert sharded_df.columns == [*edge_case_df.columns, "shard", "slot"]
    assert Counter(check_and_count_shards(sharded_df.collect(), 40)) == {
        1: len(EDGE_CASE_ROWS),
        0: 40 - len(EDGE_CASE_ROWS),
    }
    assert assign_shards(make_empty_documents(spark), HashRing(3)).count() == 0
    with pytest.raises(ValueError):
        HashRing(0)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(
        assign_shards(make_documents(spark, 30), HashRing(3)), str(tmp_path / "shards")
    )
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=2")).count() == 10


def test_job_returns_metadata_and_shard_for_every_document(spark, tmp_path):
    texts = [None, "é", *map(str, range(98))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(jobs.ring_shards(spark, str(tmp_path)).collect())
    assert [row[:4] for row in rows[:2]] == [
        (0, 16, 0, "rows"),
        (1, 18, 235179326, "rows"),
    ]
    assert set(check_and_count_shards(rows, 40)) == {2, 3}
