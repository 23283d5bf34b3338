"""Mix data sources to target weights using hierarchical token budgets.

Documents are grouped into a hierarchy, such as domain, language, source. The token budget is
allocated top-down: each node splits its budget among its children by weight. A child whose share
exceeds its capacity is capped, and the shortfall is redistributed to its siblings. If all children
are capped, the remaining shortfall is redistributed to the parent's siblings.

Each leaf concatenates its documents across epochs, with a new seeded shuffle per epoch, and takes
the prefix that covers its budget. Increasing the budget therefore only ever adds documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    sequence,
    to_json,
    when,
    xxhash64,
)

from windvane.llm.frames import (
    pack_rows,
    group_path,
    pin,
    row_key,
    unpack_rows,
    with_start_offset,
)
from windvane.operators.keyed import join_lookup


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy, with the weights of its nodes relative to their siblings.

    Weights are keyed by node value or by full path tuple; a path takes precedence. Unlisted nodes
    use ``default``, and a weight of 0 excludes a node. A document's value is read from the column
    ``name``, unless ``value`` provides an expression for it.
    """

    name: str
    weights: Mapping[str | None | tuple, float] = field(default_factory=dict)
    default: float = 1.0
    value: Column | None = None

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"A weight of the level {self.name} is negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        weight = lit(float(self.default))
        for key in sorted(self.weights, key=lambda key: isinstance(key, tuple)):
            if isinstance(key, tuple):
                matches = path == group_path(*map(lit, key))
            else:
                matches = element_at(path, -1).eqNullSafe(key)
            weight = when(matches, float(self.weights[key])).otherwise(weight)
        return weight


@dataclass(frozen=True)
class Mixture:
    """Mixture configuration: the hierarchy levels, from the top down, and the sampling budget."""

    levels: tuple[Level, ...]
    # Total number of tokens to sample. Defaults to the token count of the corpus.
    tokens: int | None = None
    # Maximum number of passes over a leaf. May be fractional.
    max_epochs: float = 2.0
    seed: int = 0

    def path(self) -> Column:
        """Return a document's path of level values, from the top level to its leaf."""
        return group_path(
            *(
                level.name if level.value is None else level.value
                for level in self.levels
            )
        )


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each ``parent``'s ``budget`` into integer child budgets that sum to it.

    Sorting by capacity per unit weight puts the capped children first. A child is capped if its
    share of the budget left by the preceding children would still exceed its capacity.
    """
    capacity = col("capacity")
    weight = col("weight")
    budget = col("budget")
    window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    siblings = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    tokens_left = budget - F.sum(capacity).over(running) + capacity
    weight_left = F.sum(weight).over(siblings) - F.sum(weight).over(running) + weight
    flagged = children.withColumn(
        "short", capacity * weight_left <= tokens_left * weight
    )

    is_capped = col("short")
    remaining = budget - F.sum(when(is_capped, capacity).otherwise(0)).over(siblings)
    uncapped_weight = F.sum(when(~is_capped, weight))
    cumulative = F.round(
        remaining * (uncapped_weight.over(running) / uncapped_weight.over(siblings))
    ).cast("long")
    share = col("reached") - coalesce(lag("reached").over(window), lit(0))
    allocation = when(is_capped, capacity).otherwise(least(share, capacity))
    return flagged.withColumn("reached", cumulative).select(
        "path", allocation.alias("budget")
    )


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``budget`` column to leaves, given their ``path`` and available tokens (``supply``).

    Leaves with zero weight or no tokens are dropped. The budgets sum to the requested token count,
    or to the total capacity of the hierarchy if that is smaller.
    """
    levels = list(enumerate(mixture.levels, start=1))
    has_weight = reduce(
        and_, (level.weight(F.slice("path", 1, depth)) > 0 for depth, level in levels)
    )
    capacity = floor(col("supply") * float(mixture.max_epochs))
    eligible = leaves.filter(has_weight & (capacity > 0))

    corpus_tokens = leaves.agg(F.sum("supply")).scalar()
    total_budget = corpus_tokens if mixture.tokens is None else lit(mixture.tokens)
    for depth, level in levels:
        nodes = eligible.groupBy(F.slice("path", 1, depth).alias("path"))
        children = nodes.agg(F.sum(capacity).alias("capacity")).withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": level.weight(col("path")),
            }
        )
        if depth == 1:
            budgets = _allocate_budget(children.withColumn("budget", total_budget))
        else:
            budgets = _allocate_budget(
                children.join(budgets.toDF("parent", "budget"), "parent")
            )
    return leaves.join(budgets, "path")


def _document_key(mixture: Mixture) -> Column:
    return row_key(to_json(mixture.path()), "text")


def _sample_documents(
    documents: DataFrame, mixture: Mixture, token_count: Column
) -> DataFrame:
    doc_sizes = documents.select(
        _document_key(mixture).alias("key"),
        mixture.path().alias("path"),
        token_count.cast("long").alias("n_tokens"),
    )
    doc_sizes = pin(doc_sizes, "token_counts").filter(col("n_tokens") > 0)
    leaves = pin(
        doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("supply")), "leaves"
    )
    budgets = pin(allocate_leaf_budgets(leaves, mixture), "budgets").filter(
        col("budget") > 0
    )

    last_epoch = expr("(budget - 1) div supply").cast("int")
    epochs = (
        join_lookup(doc_sizes, budgets, "path", how="inner")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("draw", xxhash64(lit(mixture.seed), "epoch", "key"))
    )
    epoch_offsets = with_start_offset(
        epochs, ["path", "epoch"], col("n_tokens"), "key", "n_tokens"
    )
    stream_offsets = epoch_offsets.withColumn(
        "start", col("epoch") * col("supply") + col("start")
    )
    return stream_offsets.filter(col("start") < col("budget"))


def plan_mixture(
    documents: DataFrame, mixture: Mixture, token_count: Column
) -> DataFrame:
    """Return one row for each time a document is sampled, given a token count expression.

    The columns are ``doc_id``, one per level, ``epoch`` (zero-based), ``start`` (the offset in the
    leaf's token stream), ``n_tokens``, ``leaf_supply`` and ``leaf_budget``. Documents are never
    truncated, so a leaf's last document may overshoot the budget, however long it is.

    A null level value is treated as a regular node. Documents with a null or non-positive token
    count are never sampled. Duplicate rows are separate documents, adjacent in the stream. Ties
    between siblings for a leftover token are broken by their values. Empty input returns no rows,
    and other columns are ignored.
    """
    level_columns = (
        col("path")[depth].alias(level.name)
        for depth, level in enumerate(mixture.levels)
    )
    return _sample_documents(documents, mixture, token_count).select(
        col("key.doc_id"),
        *level_columns,
        "epoch",
        "start",
        "n_tokens",
        col("supply").alias("leaf_supply"),
        col("budget").alias("leaf_budget"),
    )


def mix_documents(
    documents: DataFrame, mixture: Mixture, token_count: Column
) -> DataFrame:
    """Return each document, with all its columns, as many times as ``plan_mixture`` samples it.

    If several rows share an id, text and leaf, an arbitrary one is used for all of their samples.
    """
    sample_counts = (
        _sample_documents(documents, mixture, token_count).groupBy("key").count()
    )
    sampled = (
        pack_rows(documents, key=_document_key(mixture))
        .join(sample_counts, "key")
        .dropDuplicates(["key"])
    )
    return unpack_rows(sampled.withColumn("copy", explode(sequence(lit(1), "count"))))
