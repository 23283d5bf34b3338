"""Helpers for building test data. All stations, URLs and readings are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windvane import schemas

NOW = datetime(2024, 3, 13, tzinfo=UTC)
TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)

TABLE_SCHEMAS = {
    "stations": schemas.STATIONS_SCHEMA,
    "weather_observations": schemas.OBSERVATIONS_SCHEMA,
    "observation_responses": schemas.RESPONSES_SCHEMA,
    "station_responses": schemas.RESPONSES_SCHEMA,
    "observation_documents": schemas.DOCUMENTS_SCHEMA,
    "observation_batches": schemas.BATCHES_SCHEMA,
    "load_requests": schemas.LOAD_REQUESTS_SCHEMA,
}


def utc_datetime(text: str) -> datetime:
    """Parse a string like '03-04 12:30' as a UTC datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or df.columns
    return [
        tuple(row.values()) for row in records(df.select(*columns).orderBy(*columns))
    ]


def write_snapshot(folder: Path, **tables: list[dict]) -> Path:
    """Write each snapshot table as Parquet. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def read_table(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def station(station_id: str, latitude=None, longitude=None, **others) -> dict:
    return {
        "station_id": station_id,
        "latitude": latitude,
        "longitude": longitude,
        **others,
    }


def reading(station_id: str | None, moment: datetime | None, **measures) -> dict:
    return {"station_id": station_id, "observation_timestamp": moment, **measures}


def make_batch_row(load_seq: int, pos: int, station_id, moment, **measures) -> dict:
    metadata = {
        "load_seq": load_seq,
        "pos": pos,
        "requested_id": "any",
        "received_at": NOW,
    }
    return metadata | reading(station_id, moment, **measures)


def feature(station_id: str, moment: datetime, **measures) -> dict:
    fields = {
        schemas.MEASURE_SOURCE_FIELDS[name]: {"value": value}
        for name, value in measures.items()
    }
    url = f"https://service.example/stations/{station_id}"
    return {"properties": {"station": url, "timestamp": moment.isoformat(), **fields}}


def make_response(
    response_id: int, requested_id: str, body, status=200, fetched_at=NOW
) -> dict:
    """Build a raw response row, serializing the body to JSON unless it is a string or None."""
    return {
        "response_id": response_id,
        "requested_id": requested_id,
        "fetched_at": fetched_at,
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def poll(response_id: int, requested_id: str, *features, fetched_at=NOW) -> dict:
    return make_response(
        response_id, requested_id, {"features": features}, fetched_at=fetched_at
    )


def description(
    response_id: int, requested_id: str, identifier=None, name=None
) -> dict:
    properties = {"stationIdentifier": identifier or requested_id, "name": name}
    return make_response(response_id, requested_id, {"properties": properties})
