"""Shared classifier training utilities: bounded sampling and gradient descent."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, exp, lit, xxhash64

from windvane.operators.keyed import join_lookup


def bounded_sample(
    df: DataFrame,
    max_rows: int,
    seed: int,
    key: str = "doc_id",
    balance: str | None = None,
) -> DataFrame:
    """Sample at most ``max_rows`` narrow rows by a hash of ``key``, independent of partitioning.

    ``balance`` stratifies by that column: each non-null value gets about the same number of rows,
    if it has enough. Rows are filtered before ranking so that few reach the ranking task.
    """
    if balance:
        group_sizes_df = df.groupBy(balance).agg(count("*").alias("peers"))
        with_counts_df = join_lookup(df, group_sizes_df, balance)
    else:
        with_counts_df = df.withColumn("peers", lit(df.count()))
    uniform_hash = xxhash64(lit(seed), key) / 2.0**64 + 0.5
    candidates_df = with_counts_df.withColumn(
        "rank", uniform_hash * col("peers")
    ).filter(col("rank") <= max_rows)
    return (
        candidates_df.orderBy("rank", *df.columns).limit(max_rows).select(*df.columns)
    )


def sample_texts(
    documents_df: DataFrame, labels_df: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Take a bounded sample of ``labels_df`` and join each document's ``text`` on ``doc_id``.

    The sample is drawn first and is small enough to broadcast, so no text is shuffled. Rows
    with a null or unmatched ``doc_id`` are dropped.
    """
    sample_df = bounded_sample(
        labels_df.filter(col("doc_id").isNotNull()).distinct(), max_rows, seed
    )
    return documents_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def probability(margin: Column) -> Column:
    """Apply the logistic function to a column."""
    return 1 / (1 + exp(-margin))


class Adam:
    """Adam optimiser that updates parameter arrays in place (Kingma and Ba, ICLR 2015)."""

    def __init__(self, *parameters: np.ndarray):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        """Apply one update, given a gradient for each parameter array."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
