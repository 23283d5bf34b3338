"""Helpers for comparing a job's output against its DuckDB reference query."""

from pathlib import Path

import duckdb
import pyarrow as pa

from tests.builders import TABLE_SCHEMAS
from windvane.plans.statements import build_statement

# Job name -> (reference query for the other columns, free-text column to exclude).
PARTIAL_SQL_REFERENCES = {
    "load_run_report": ("response_outcomes", "message"),
    "metrics_json_export": ("published_metric_records", "json_record"),
}

# Trigonometric results differ between engines in the last digits. Other columns must match exactly.
APPROXIMATE_COLUMNS = {"distance_km"}


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each snapshot table."""
    conn = duckdb.connect()
    for table in TABLE_SCHEMAS:
        conn.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
    return conn


def assert_matches_reference_sql(name: str, result: pa.Table, folder: Path) -> None:
    """Assert that the result has the reference query's schema and rows, ignoring row order."""
    if name in PARTIAL_SQL_REFERENCES:
        name, free_text_column = PARTIAL_SQL_REFERENCES[name]
        result = result.drop_columns(free_text_column)
    with connect_duckdb(folder) as conn:
        conn.execute(f"CREATE TABLE expected AS {build_statement(name)}")
        expected = conn.table("expected")
        actual = conn.from_arrow(result)
        assert actual.columns == expected.columns
        assert actual.types == expected.types

        columns = ", ".join(
            f"round({column}, 7)" if column in APPROXIMATE_COLUMNS else column
            for column in expected.columns
        )
        actual.create_view("actual")
        for left, right in (("actual", "expected"), ("expected", "actual")):
            diff = conn.sql(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            assert (
                len(diff) == 0
            ), f"only in the {left} rows:\n{diff.order('ALL').limit(8)}"
