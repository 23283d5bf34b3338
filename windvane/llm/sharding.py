"""Sharding on a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of 64-bit hashes. A row is assigned to the shard of the
first node clockwise from its key, continuing clockwise if that shard is full (Mirrokni, Thorup and
Zadimoghaddam, SODA 2018). This guarantees balance, and few rows move when shards or rows are added.

Rows between the same two nodes follow the same probe sequence. Routing is therefore computed from
per-segment row counts, whose number depends only on the ring. Each row then only needs its rank
within its segment.
"""

import math
from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, when, xxhash64

from windvane.llm.frames import pack_rows, pin, unpack_rows, with_start_offset
from windvane.llm.words import STEP, mix_hash
from windvane.operators.keyed import flag_matching_keys

# Limits the collected counts and the broadcast routing table to tens of MB.
MAX_NODES = 1 << 19

_ROUTE_COLUMNS = "queue", "first", "taken", "shard", "first_slot"


class HashRing:
    """Virtual nodes in clockwise order. Each shard's nodes are independent of the other shards."""

    def __init__(self, n_shards: int, virtual_nodes: int = 128):
        if min(n_shards, virtual_nodes) < 1 or n_shards * virtual_nodes > MAX_NODES:
            raise ValueError(f"A ring has from 1 to {MAX_NODES} virtual nodes in all")
        shard_ids, replica_ids = np.divmod(
            np.arange(n_shards * virtual_nodes), virtual_nodes
        )
        points = mix_hash(
            ((shard_ids << 32) + replica_ids + 1).view(np.uint64) * STEP
        ).view(np.int64)
        order = np.argsort(points)
        self.shards = n_shards
        self.points = points[order]
        self.owners = shard_ids[order].tolist()

    def next_node(self, position: Column) -> Column:
        """Return the index of the first node at or after ``position`` on the ring."""
        points = self.points

        @arrow_udf("long")
        def next_node(positions: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(points, positions.to_numpy()) % len(points))

        return next_node(position)

    def capacities(self, n_rows: int, slack: float) -> list[int]:
        """Return each shard's row capacity. Capacities differ by at most one."""
        base_capacity, remainder = divmod(
            n_rows + math.ceil(n_rows * slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def routes(
        self, queue_sizes: Mapping[int, int], slack: float
    ) -> list[tuple[int, ...]]:
        """Route each queue's rows to shards, returning tuples of ``_ROUTE_COLUMNS``.

        A queue's id is its phase times the number of nodes, plus its starting node. Queues in a
        phase advance one node at a time, so overflow never displaces their first-choice rows.
        """
        capacities = self.capacities(sum(queue_sizes.values()), slack)
        loads = [0] * self.shards
        n_nodes, routes = len(self.owners), []
        for _, phase_queues in groupby(
            sorted(queue_sizes), key=lambda queue: queue // n_nodes
        ):
            pending = deque((queue, queue, 0) for queue in phase_queues)
            while pending:
                queue, node, offset = pending.popleft()
                shard = self.owners[node % n_nodes]
                n_assigned = min(
                    queue_sizes[queue] - offset, capacities[shard] - loads[shard]
                )
                if n_assigned:
                    routes.append((queue, offset, n_assigned, shard, loads[shard]))
                    loads[shard] += n_assigned
                if offset + n_assigned < queue_sizes[queue]:
                    pending.append((queue, node + 1, offset + n_assigned))
        return routes


def assign_shards(
    documents: DataFrame,
    ring: HashRing,
    key: Column | str = "doc_id",
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With no slack, shard
    sizes differ by at most one; with more slack, fewer rows overflow to another shard.

    Rows that share a key are assigned first, so they stay co-located unless such rows alone fill
    their shard. The load bound always takes precedence: a hot key with a third of the rows spans
    many shards and is ranked by many tasks. Null is treated as a regular key, and duplicate rows
    each get a slot. Empty input returns no rows. All columns are shuffled, so pass only those needed.
    """
    if slack < 0:
        raise ValueError("The slack cannot be negative")
    spark = documents.sparkSession
    sort_hash = xxhash64("doc_id", key)
    hashed = pin(
        pack_rows(documents, position=xxhash64(key), draw=sort_hash), "ring_positions"
    )

    shared_keys = hashed.groupBy("position").count().filter(col("count") > 1)
    phase_offset = when(col("shared"), 0).otherwise(len(ring.owners))
    queued = flag_matching_keys(hashed, shared_keys, "position", "shared").select(
        "row", "draw", (ring.next_node(col("position")) + phase_offset).alias("queue")
    )
    queued = pin(queued, "ring_queues")

    route_rows = ring.routes(dict(queued.groupBy("queue").count().collect()), slack)
    columns = np.array(route_rows, np.int64).reshape(-1, len(_ROUTE_COLUMNS)).T
    routes = spark.createDataFrame(pa.table(dict(zip(_ROUTE_COLUMNS, columns))))

    offset = col("start") - col("first")
    routed = (
        with_start_offset(queued, ["queue"], lit(1))
        .join(broadcast(routes), "queue")
        .filter((offset >= 0) & (offset < col("taken")))
        .withColumns(
            {"shard": col("shard").cast("int"), "slot": col("first_slot") + offset}
        )
    )
    return unpack_rows(routed, "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and ordered by slot across files."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
