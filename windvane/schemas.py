"""Column names and explicit schemas for the stored tables and raw inputs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STATION_COL = "station_id"
TIMESTAMP_COL = "observation_timestamp"
DATE_COL = "observation_date"
READING_KEY = [STATION_COL, TIMESTAMP_COL]

# Maps each of the six measure columns to its field name in the service's JSON.
MEASURE_SOURCE_FIELDS = {
    "temperature": "temperature",
    "dewpoint": "dewpoint",
    "wind_speed": "windSpeed",
    "barometric_pressure": "barometricPressure",
    "relative_humidity": "relativeHumidity",
    "precipitation_last_hour": "precipitationLastHour",
}
MEASURES = list(MEASURE_SOURCE_FIELDS)
STATION_ATTRIBUTES = ["station_name", "station_timezone", "latitude", "longitude"]


def build_struct_type(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_READING_FIELDS = {
    STATION_COL: StringType(),
    TIMESTAMP_COL: TimestampType(),
    **dict.fromkeys(MEASURES, DoubleType()),
}

STATIONS_SCHEMA = build_struct_type(
    station_id=StringType(),
    station_name=StringType(),
    station_timezone=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)

OBSERVATIONS_SCHEMA = build_struct_type(**_READING_FIELDS)

HIGH_WATER_MARKS_SCHEMA = build_struct_type(
    station_id=StringType(), latest_observation=TimestampType()
)

RESPONSES_SCHEMA = build_struct_type(
    response_id=LongType(),
    requested_id=StringType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    fetch_error=StringType(),
    body=StringType(),
)

DOCUMENTS_SCHEMA = build_struct_type(
    document_id=LongType(),
    requested_id=StringType(),
    fetched_at=TimestampType(),
    features=ArrayType(
        build_struct_type(
            properties=build_struct_type(
                station=StringType(),
                timestamp=StringType(),
                **dict.fromkeys(
                    MEASURE_SOURCE_FIELDS.values(),
                    build_struct_type(value=DoubleType()),
                ),
            )
        )
    ),
)

BATCHES_SCHEMA = build_struct_type(
    load_seq=LongType(),
    pos=IntegerType(),
    requested_id=StringType(),
    received_at=TimestampType(),
    **_READING_FIELDS,
)

LOAD_REQUESTS_SCHEMA = build_struct_type(
    request_id=LongType(),
    requested_at=TimestampType(),
    origin=StringType(),
    body=StringType(),
    default_selector=StringType(),
)
