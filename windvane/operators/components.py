"""Connected components by randomised contraction.

Each iteration maps every node to a representative, the node with the lowest hash among itself and
its neighbours, and rewrites the edges between representatives. The graph shrinks by a constant
factor each time, so a chain of any length takes a logarithmic number of iterations. See Bögeholz,
Brand and Todor, "In-database connected component analysis" (ICDE 2020).

Duplicates and aliases usually form star graphs, which contract slowly by hash alone. The first
iteration therefore uses the lowest id instead, and on alternate iterations each leaf node maps to
its only neighbour. A star of any size then contracts in two iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from windvane.operators.keyed import join_lookup
from windvane.session import checkpoint


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return checkpoint(edges.filter(col("a") != col("b")).select(*endpoints).distinct())


def _moves(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its representative ``target``. Aggregation avoids skew on hub nodes."""
    hashed_endpoints = (
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    min_endpoint = (
        least(*hashed_endpoints) if seed else struct(least("a", "b").alias("id"))
    )
    directed_edges = (
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    candidates = edges.select(
        inline(array(*directed_edges)), min_endpoint.alias("lowest")
    )
    is_leaf = (count("*") == 1) & lit(seed % 2 == 0)
    target = when(is_leaf, F.min("other")).otherwise(F.min("lowest")["id"])
    return checkpoint(candidates.groupBy("node").agg(target.alias("target")))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their targets, leaving unmapped nodes unchanged."""
    joined = join_lookup(df, mapping.toDF(column, "_target"), column)
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a ``target`` that uniquely identifies its component.

    ``edges`` has the columns ``a`` and ``b``. Direction, duplicates and cycles do not matter.
    """
    edges = _normalise_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = _moves(edges, seed=len(mappings))
        mappings.append(mapping)
        edges = _normalise_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    # Compose the mappings in reverse order so that the smallest tables are joined first.
    components = mappings.pop() if mappings else edges.toDF("node", "target")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "target", components)
    return components


def label_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Group members whose nodes belong to the same connected component.

    ``members`` has one row per ``member`` with its ``node``. Each member is assigned a
    ``group_id``, the lowest member of its group, and a ``group_size``.
    """
    labelled = checkpoint(_relabel_nodes(members, "node", connected_components(edges)))
    groups = labelled.groupBy("node").agg(
        F.min("member").alias("group_id"), count("*").alias("group_size")
    )
    return join_lookup(labelled, groups, "node").select(
        "member", "group_id", "group_size"
    )
