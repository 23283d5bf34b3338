"""Quality rules whose limits adapt to each language and source. Built-in functions only.

Each signal's distribution is summarised per group in a DDSketch (Masson, Rim and Lee, VLDB 2019):
counts in logarithmic buckets. Sketches merge by adding counts, so they are the same however the
rows are partitioned, can be kept and combined across crawls, and give a small group the limits of
its whole language for free.

Limits are fences around the quartiles, not percentiles. A percentile would throw away a fixed
share of even the cleanest source, and no more than that share of the dirtiest.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    ln,
    max_by,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
)

from windvane.llm.frames import group_path, pin, row_key, anti_join
from windvane.llm.text_statistics import compute_text_counts, ratio
from windvane.operators.keyed import join_lookup

# Quantiles are within one percent of the true value; smaller values than SMALLEST count as it.
GAMMA, SMALLEST = 1.01 / 0.99, 1e-6


@dataclass(frozen=True)
class Signal:
    """A ratio of ``text_statistics`` that is suspect when unusually high, or also when low.

    ``least_spread`` stands in for the distance between the quartiles where that is smaller, as in
    a source that never has symbols or is mostly copies of one text.
    """

    name: str
    least_spread: float
    two_sided: bool = False


@dataclass(frozen=True)
class QualityRules:
    """What is measured, among which peers, and how far from them a document may lie."""

    signals: tuple[Signal, ...] = (
        Signal("word_length", 0.6, two_sided=True),
        Signal("symbols_per_word", 0.03),
        Signal("non_letter_share", 0.06),
        Signal("capital_share", 0.06),
        Signal("echo_share", 0.06),
        Signal("dup_line_share", 0.15),
    )
    # Columns from the widest group to the narrowest.
    groups: tuple[str, ...] = ("lang", "source")
    # Fences stand this many spreads beyond the quartiles.
    reach: float = 3.0
    # A group with fewer documents takes the fences of the next wider one.
    min_documents: int = 50
    # The base rules, which hold everywhere. Documents that fail them stay out of the sketches.
    min_words: int = 20
    max_repeat_percent: int = 30

    def key(self) -> Column:
        """What identifies a document, as far as these rules can tell documents apart."""
        return row_key(to_json(group_path(*self.groups)), "text")


def measure_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Each document's ``key``, ``group``, counts, and whether it fails the base rules."""
    counts = compute_text_counts(
        documents, key=rules.key(), group=group_path(*rules.groups)
    )
    words = col("n_words")
    repeated = col("n_repeat_words")
    failed = (words < rules.min_words) | (
        100 * repeated > rules.max_repeat_percent * words
    )
    return counts.withColumn("base_failed", failed)


def build_sketches(
    measured: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """A sketch per ``group`` and ``signal``, as rows of ``bucket`` and ``count``.

    The union of such tables is the merged sketch of their documents.
    """

    def entry(signal: Signal) -> Column:
        bucket = ceil(ln(greatest(ratio(signal.name), lit(SMALLEST))) / math.log(GAMMA))
        return struct(lit(signal.name).alias("signal"), bucket.alias("bucket"))

    sound = measured.filter(~col("base_failed"))
    entries = sound.select("group", inline(array(*map(entry, rules.signals))))
    return entries.groupBy("group", "signal", "bucket").count()


def _explode_scopes(group: str) -> Column:
    """A row for the group and for each wider one, up to the whole corpus."""
    depths = sequence(lit(0), size(group))
    return explode(transform(depths, lambda depth: F.slice(group, 1, depth)))


def _compute_quartiles(sketches: DataFrame) -> DataFrame:
    """Merge the sketches into every wider ``scope``, and read the quartiles of each."""
    merged = (
        sketches.withColumn("scope", _explode_scopes("group"))
        .groupBy("scope", "signal", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    one_sketch = Window.partitionBy("scope", "signal")
    ranked = merged.withColumns(
        {
            "rank": F.sum("count").over(one_sketch.orderBy("bucket")),
            "total": F.sum("count").over(one_sketch),
        }
    )

    def quantile(share: float) -> Column:
        bucket = F.min(when(col("rank") >= share * col("total"), col("bucket")))
        return 2 * F.pow(lit(GAMMA), bucket) / (GAMMA + 1)

    return ranked.groupBy("scope", "signal", "total").agg(
        quantile(0.25).alias("lower"), quantile(0.75).alias("upper")
    )


def fences(sketches: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """For each sketched ``group``, ``fences``: every signal's ``low`` and ``high`` limit."""

    def fence(signal: Signal) -> Column:
        lower, upper = col("lower"), col("upper")
        margin = rules.reach * greatest(upper - lower, lit(signal.least_spread))
        low = lower - margin if signal.two_sided else lit(0.0)
        own = col("signal") == signal.name
        limits = F.max(when(own, low)), F.max(when(own, upper + margin))
        return struct(limits[0].alias("low"), limits[1].alias("high")).alias(
            signal.name
        )

    reliable = (col("total") >= rules.min_documents) | (size("scope") == 0)
    by_scope = (
        _compute_quartiles(sketches)
        .filter(reliable)
        .groupBy("scope")
        .agg(struct(*map(fence, rules.signals)).alias("fences"))
    )
    choices = (
        sketches.select("group")
        .distinct()
        .withColumn("scope", _explode_scopes("group"))
    )
    narrowest = max_by("fences", size("scope")).alias("fences")
    return (
        join_lookup(choices, by_scope, "scope", how="inner")
        .groupBy("group")
        .agg(narrowest)
    )


def _compute_verdicts(
    documents: DataFrame, rules: QualityRules, earlier: DataFrame | None
) -> DataFrame:
    measured = pin(measure_documents(documents, rules), "text_counts")
    sketches = pin(build_sketches(measured, rules), "sketches")
    if earlier is not None:
        sketches = sketches.unionByName(earlier)

    def breach(signal: Signal) -> Column:
        fence = col("fences")[signal.name]
        return when(
            ~ratio(signal.name).between(fence["low"], fence["high"]), signal.name
        )

    reason = coalesce(when(col("base_failed"), "base"), *map(breach, rules.signals))
    fenced = join_lookup(measured, pin(fences(sketches, rules), "fences"), "group")
    return fenced.withColumns({"kept": reason.isNull(), "reason": reason}).drop(
        "group", "fences"
    )


def evaluate_documents(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed``, ``kept`` and ``reason``.

    The reason is ``base``, the first signal beyond its fence, or null. ``earlier`` may hold the
    sketches of other documents, which then count towards the fences.

    Null and empty texts have no words and fail the base rules. A null language or source is a
    group of its own. A value exactly on a fence passes. Repeated rows each count and get a row.
    Other columns are ignored, and an empty table gives no rows.
    """
    verdicts = _compute_verdicts(documents, rules, earlier)
    return verdicts.select(col("key.doc_id"), "*").drop("key")


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns."""
    rejected = _compute_verdicts(documents, rules, earlier).filter(~col("kept"))
    return anti_join(documents, rules.key(), rejected)
