"""Allow or block URLs using explicit rules, falling back to a trained model when none matches.

The model is a logistic regression on hashed character n-grams of host and path. Its weights become
an array literal, so scoring is one projection of built-in functions: no join, shuffle or Python UDF.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    from_json,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    transform,
    translate,
    when,
)

from windvane.functions.generators import evaluate_once
from windvane.llm.frames import pack_rows, unpack_rows
from windvane.llm.training import Adam, bounded_sample, probability, sigmoid

GRAM_SIZES, SLOTS = (3, 4, 5), 1 << 15

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def parse_url(url_col: Column | str = "url") -> dict[str, Column]:
    """Extract ``host`` and ``path``; both are empty for a null URL or one without ``://``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A to Z lower-cased.
    The path runs from there to ``?``, ``#`` or the end.
    """
    host, path = (
        regexp_extract(coalesce(url_col, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self) -> Column:
        """Return whether the rule matches the ``host`` and ``path`` columns."""
        dotted_host = concat(lit("."), "host")
        return dotted_host.endswith(f".{self.host}") & col("path").startswith(self.path)

    def __str__(self) -> str:
        return self.host + self.path


def _hash_ngrams(col_name: str) -> Column:
    """Hash a column's n-grams, with boundary markers, to buckets. Host and path hash differently."""
    padded = concat(lit("^"), col_name, lit("$"))
    ngrams = (
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))")) for size in GRAM_SIZES
    )
    return transform(
        concat(*ngrams), lambda ngram: pmod(F.hash(lit(col_name), ngram), SLOTS)
    )


@dataclass(frozen=True)
class UrlModel:
    """One weight per hash bucket, plus a bias. Each URL part's n-grams are scaled to unit length."""

    weights: Sequence[float]
    bias: float

    def score(self) -> Column:
        """Return the probability that a URL should be blocked, from its ``host`` and ``path``."""
        # Spark constant-folds this to one literal; F.array would need one expression per weight.
        weights = from_json(lit(json.dumps(list(self.weights))), "array<double>")

        def add_part_margin(margin: Column, buckets: Column) -> Column:
            total = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return margin + total / sqrt(greatest(F.size(buckets), lit(1)))

        parts = array(_hash_ngrams("host"), _hash_ngrams("path"))
        return probability(aggregate(parts, lit(self.bias), add_part_margin))


def fit_url_model(
    labelled_df: DataFrame, max_rows: int = 4_000, n_steps: int = 200, seed: int = 0
) -> UrlModel:
    """Fit a model on a DataFrame with ``url`` and boolean ``blocked`` columns.

    Uses at most ``max_rows`` rows, roughly balanced by label. Duplicates and rows with a null in
    either column are dropped. With no training rows, all URLs score just under 0.5.
    """
    distinct_df = (
        labelled_df.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    sample_df = bounded_sample(
        distinct_df, max_rows, seed, key="url", balance="blocked"
    )
    features_df = sample_df.withColumns(parse_url()).select(
        "blocked", _hash_ngrams("host"), _hash_ngrams("path")
    )
    examples = sorted(features_df.collect())
    weights, bias = np.zeros(SLOTS), np.array([-1e-6])

    labels = np.array([example[0] for example in examples], float)
    parts = [part for example in examples for part in example[1:]]
    sizes = np.array([len(part) for part in parts], np.int64)
    buckets = np.fromiter((bucket for part in parts for bucket in part), np.int64)
    rows = np.repeat(np.arange(len(parts)) // 2, sizes)
    values = np.repeat(sizes, sizes) ** -0.5

    optimiser = Adam(weights, bias)
    for step in range(n_steps):
        margins = bias + np.bincount(
            rows, values * weights[buckets], minlength=len(examples)
        )
        errors = sigmoid(margins) - labels
        # Gradient of the summed loss plus a Gaussian prior with variance 20 on each weight.
        gradient = (
            np.bincount(buckets, values * errors[rows], minlength=SLOTS) + weights / 20
        )
        optimiser.step(0.2 * (1 - step / n_steps), gradient, errors.sum())
    return UrlModel(weights.round(4).tolist(), float(bias[0]))


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to rows with a ``url``.

    The longest matching rule applies; ties prefer the longer host, then ``block``. If no rule
    matches, ``rule`` is null and the URL is blocked when its score is at least ``threshold``.

    A null or malformed URL has no n-grams and is scored by the bias alone. Long URLs are not
    truncated, duplicate rows get the same result, and empty input produces empty output.
    """
    if {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError("A rule's verdict is allow or block")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(str(rule)), len(rule.host), rule.verdict)
    )
    rule_matches = (
        when(r.fits(), array(lit(str(r)), lit(r.verdict)))
        for r in reversed(sorted_rules)
    )
    model_verdict = when(col("score") >= threshold, "block").otherwise("allow")
    decision = coalesce(*rule_matches, array(lit(None).cast("string"), model_verdict))

    scored_df = pack_rows(pages_df, **parse_url()).select(
        "*", evaluate_once(score=model.score())
    )
    classified_df = scored_df.withColumns({"rule": decision[0], "verdict": decision[1]})
    return unpack_rows(classified_df, "host", "path", "rule", "verdict", "score")
