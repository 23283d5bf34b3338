"""A quality classifier that is a short, readable list of weighted rules.

Shallow boosted trees are grown on text statistics, and the path to each of their nodes is a
candidate rule. A lasso-penalised logistic regression keeps a few (Friedman and Popescu, "Predictive
learning via rule ensembles", 2008). These compile into one column expression, so scoring needs
neither Python nor a shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from windvane.llm.frames import unpack_rows
from windvane.llm.text_statistics import RATIOS, compute_text_counts, ratio
from windvane.llm.training import probability, sample_texts, sigmoid

STATISTICS = ("n_words", *RATIOS)


def statistic(name: str) -> Column:
    """One of ``STATISTICS``, from the columns of ``count_text``."""
    return ratio(name) if name in RATIOS else col(name).cast("double")


class Condition(NamedTuple):
    """A statistic is above a cut, or is not."""

    name: str
    above: bool
    cut: float

    def holds(self, value):
        """The condition on the statistic's values, as an array or as a column."""
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """The log odds of a good text: the bias, plus the weight of every rule that holds."""

    bias: float
    weights: dict[Rule, float]

    def column(self) -> Column:
        """The chance of a good text, from the columns of ``count_text``."""

        def term(rule: Rule) -> Column:
            holds = reduce(and_, (part.holds(statistic(part.name)) for part in rule))
            return when(holds, self.weights[rule]).otherwise(0.0)

        return probability(reduce(add, map(term, self.weights), lit(self.bias)))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` to each row. For a null or empty text, all statistics are 0."""
        counted = compute_text_counts(documents, row=struct("*"))
        return unpack_rows(counted.withColumn("score", self.column()), "score")

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.bias:+.2f} always", *lines])


def _find_best_split(
    values: np.ndarray, errors: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    """The column and the cut, midway between two values, that explain most of the errors."""
    size = len(errors)
    if size < 2 * min_leaf:
        return None
    order = np.argsort(values, axis=0, kind="stable")
    ordered = np.take_along_axis(values, order, axis=0)
    left = np.arange(1, size)[:, None]
    gains = np.cumsum((errors - errors.mean())[order], axis=0)[:-1] ** 2 / (
        left * (size - left)
    )
    gains[
        (ordered[1:] == ordered[:-1]) | (np.minimum(left, size - left) < min_leaf)
    ] = 0
    place, column = np.unravel_index(gains.argmax(), gains.shape)
    if gains[place, column] < 1e-12:
        return None
    return int(column), float(ordered[place : place + 2, column].mean())


def extract_tree_rules(
    values: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    seed: int,
    min_leaf: int = 3,
) -> dict[Rule, np.ndarray]:
    """The paths of boosted trees, each with the rows it holds for; one path per set of rows.

    Each tree sees half of the rows and half of the statistics, so that the rules are varied.
    """
    random = np.random.default_rng(seed)
    margins = np.zeros(len(labels))
    found: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for _ in range(trees):
        errors = labels - sigmoid(margins)
        seen = random.random(len(labels)) < 0.5
        columns = random.permutation(len(STATISTICS))[: (len(STATISTICS) + 1) // 2]
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            rule, holds = nodes.pop()
            rows, split = holds & seen, None
            if len(rule) < depth:
                split = _find_best_split(
                    values[rows][:, columns], errors[rows], min_leaf
                )
            if not split:
                margins[holds] += errors[rows].sum() / (rows.sum() + 1)
                continue
            column, cut = columns[split[0]], split[1]
            for above in (False, True):
                condition = Condition(STATISTICS[column], above, cut)
                nodes.append(
                    ((*rule, condition), holds & condition.holds(values[:, column]))
                )
                found.setdefault(np.packbits(nodes[-1][1]).tobytes(), nodes[-1])
    return dict(found.values())


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalties: np.ndarray, steps: int = 1500
) -> tuple[np.ndarray, float]:
    """Weights and a bias for the mean logistic loss plus each weight's size times its penalty.

    It uses accelerated proximal gradient steps, which leave most weights exactly 0.
    """
    means = design.mean(axis=0)
    centred = np.column_stack((design - means, np.ones(len(labels)))).astype(np.float32)
    rate = 4 * len(labels) / float(np.linalg.eigvalsh(centred.T @ centred)[-1])
    shrink = rate * np.append(penalties, 0)
    weights = ahead = np.zeros(centred.shape[1])
    for step in range(steps):
        errors = (sigmoid(centred @ ahead.astype(np.float32)) - labels) / len(labels)
        moved = ahead - rate * (errors.astype(np.float32) @ centred)
        earlier = weights
        weights = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        ahead = weights + step / (step + 3) * (weights - earlier)
    return weights[:-1], float(weights[-1] - means @ weights[:-1])


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Learn from at most ``max_rows`` documents that have a ``label``, 1 for good and 0 for bad.

    ``labels`` is keyed by ``doc_id``. A rule's penalty grows with its number of conditions. Null
    labels and ids are skipped, repeated rows count once, and other columns are ignored. With
    nothing to tell apart there are no rules, and all texts score the smoothed share of good ones.
    """
    known = labels.select("doc_id", col("label").cast("double")).dropna()
    sample = sample_texts(documents, known, max_rows, seed)
    counted = compute_text_counts(sample, doc_id=col("doc_id"), label=col("label"))
    rows = counted.select(
        "doc_id", "label", *(statistic(name).alias(name) for name in STATISTICS)
    )
    table = np.array(sorted(rows.distinct().limit(max_rows).collect()))
    table = table.reshape(-1, len(rows.columns))
    good, values = table[:, 1], table[:, 2:]

    rules = extract_tree_rules(values, good, trees, depth, seed)
    if not rules:
        return RuleEnsemble(
            float(np.log((good.sum() + 1) / ((1 - good).sum() + 1))), {}
        )
    penalties = penalty * np.sqrt([len(rule) for rule in rules])
    weights, bias = fit_lasso_logistic(
        np.column_stack(list(rules.values())), good, penalties
    )
    return RuleEnsemble(bias, {rule: float(w) for rule, w in zip(rules, weights) if w})
