"""Generator expressions that add several columns at once, for use in ``select``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def _named_struct(columns: Mapping[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in columns.items()))


def explode_cases(label_col: str, cases: Mapping[str, Mapping[str, Column]]) -> Column:
    """Generate one row per case, with its name in ``label_col`` followed by its columns."""
    return inline(
        array(
            *(
                _named_struct({label_col: lit(case), **columns})
                for case, columns in cases.items()
            )
        )
    )


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive expressions in a generator so that Spark evaluates them only once.

    Predicate pushdown inlines a projected column's whole expression at every reference in a
    filter. Filters on generator output are not pushed down. Each generator also gets its own
    codegen method, which keeps generated code small enough for the JIT compiler.
    """
    return inline(array(_named_struct(columns)))
