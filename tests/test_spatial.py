"""Test neighbours, sites and connected components on clusters and chains against brute force."""

import math
import random

import pytest
from pyspark.sql.functions import array, col, explode

from tests.builders import station, values, write_snapshot
from tests.comparison import assert_matches_reference_sql
from windvane.operators.components import label_groups
from windvane.operators.neighbours import find_nearest_neighbours
from windvane.operators.sites import group_into_sites
from windvane.sources.snapshot import Snapshot

DEGREES_PER_KM = 180 / math.pi / 6371


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    rng = random.Random(2)

    def make_cluster(
        count: int, latitude: float, longitude: float, width_km: float
    ) -> list[tuple]:
        def sample_offset() -> float:
            return rng.uniform(-0.5, 0.5) * width_km * DEGREES_PER_KM

        points = (
            (latitude + sample_offset(), longitude + sample_offset())
            for _ in range(count)
        )
        return [(lat, (lon + 180) % 360 - 180) for lat, lon in points]

    positions = [
        *[(0.0, 0.0)] * 120,
        *make_cluster(60, 0.0, 0.0, 0.001),
        *make_cluster(200, 0.0, 0.0, 150),
        *make_cluster(100, 52.0, 180.0, 12),
        *[(90 - rng.uniform(0, 0.03), rng.uniform(-180, 180)) for _ in range(40)],
        *[
            (-30 + n * 0.9 * DEGREES_PER_KM + rng.uniform(0, 1e-4), 40.0)
            for n in range(40)
        ],
        (None, 1.0),
        (91.0, 1.0),
        (float("nan"), 1.0),
    ]
    # Pairs of clusters whose closest stations are just over or just under 1 km apart.
    for n, shift_km in enumerate((0.84, 0.86, 0.88, 0.89, 0.9)):
        shift = shift_km * DEGREES_PER_KM
        positions += make_cluster(30, 1.0, 10.0 + n, 0.2) + make_cluster(
            30, 1.0 + shift, 10.0 + n + shift, 0.2
        )
    rng.shuffle(positions)
    stations = [station(f"S{n}", *position) for n, position in enumerate(positions)]
    return write_snapshot(tmp_path_factory.mktemp("crowded"), stations=stations)


def test_nearest_neighbours_are_exact_in_dense_clusters(spark, crowded, settings):
    # Disable AQE coalescing so the space-filling curve spans several partitions on this small input.
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = find_nearest_neighbours(Snapshot(spark, crowded).stations()).toArrow()
    assert_matches_reference_sql("nearest_stations", result, crowded)


@pytest.mark.parametrize("direct_limit", [16, 4096])
def test_sites_are_exact_with_and_without_splitting_dense_clusters(
    spark, crowded, direct_limit
):
    sites_df = group_into_sites(
        Snapshot(spark, crowded).stations(), direct_limit=direct_limit
    )
    assert_matches_reference_sql(
        "colocated_station_groups", sites_df.toArrow(), crowded
    )


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    chain = [(n, n + 1) for n in range(300)]
    hub = [(999, n) for n in range(400, 700)] * 2
    cycle = [(1000, 1001), (1001, 1002), (1002, 1000), (2000, 2000)]
    edges_df = spark.createDataFrame(chain + hub + cycle, "a long, b long")
    nodes_df = edges_df.select(explode(array("a", "b")).alias("node")).distinct()
    components_df = label_groups(nodes_df.withColumn("member", col("node")), edges_df)
    assert values(components_df.groupBy("group_id", "group_size").count()) == [
        (0, 301, 301),
        (400, 301, 301),
        (1000, 3, 3),
        (2000, 1, 1),
    ]
