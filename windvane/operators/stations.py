"""Flatten station documents and derive the latest attributes, metadata history and aliases."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    nullif,
    struct,
    when,
)

from windvane.functions import variants
from windvane.functions.generators import evaluate_once
from windvane.functions.responses import fetch_class, is_readable, parse_body
from windvane.operators.components import label_groups
from windvane.operators.keyed import get_latest_by_key
from windvane.operators.ordered import (
    Previous,
    Running,
    Series,
    build_hot_key_filter,
    build_id_buckets,
    build_time_bucket,
)
from windvane.schemas import STATION_COL, STATION_ATTRIBUTES
from windvane.session import checkpoint


def flatten_stations(responses: DataFrame) -> DataFrame:
    """Replace each station response's body with its ``fetch_class`` and the five stored columns.

    The station id comes from the response, falling back to the requested id. Missing and
    wrongly typed fields are null, as are all five columns of an unreadable response.
    """
    document = col("document")
    get_field = partial(variants.content, document)
    returned_id = variants.as_text(get_field(".properties.stationIdentifier"))
    station_id = coalesce(nullif(returned_id, lit("")), col("requested_id"))
    parsed = responses.select("*", evaluate_once(document=parse_body()))
    return parsed.withColumns(
        {
            "fetch_class": fetch_class(variants.is_object(document)),
            STATION_COL: when(variants.is_object(document), station_id),
            "station_name": variants.as_text(get_field(".properties.name")),
            "station_timezone": variants.as_text(get_field(".properties.timeZone")),
            "latitude": variants.as_number(get_field(".geometry.coordinates[1]")),
            "longitude": variants.as_number(get_field(".geometry.coordinates[0]")),
        }
    ).drop("document", "body")


def get_readable_stations(responses: DataFrame) -> DataFrame:
    """Flatten station responses and keep only the readable ones."""
    return flatten_stations(responses).filter(is_readable())


def get_latest_attributes(flattened: DataFrame) -> DataFrame:
    """Return one row per station, from its readable response with the highest ``response_id``."""
    valid_responses = flattened.filter(col(STATION_COL).isNotNull())
    attributes = valid_responses.select(STATION_COL, *STATION_ATTRIBUTES, "response_id")
    return get_latest_by_key(attributes, [STATION_COL], ["response_id"])


def build_metadata_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station attributes, with a validity period per version."""
    order_cols = ["fetched_at", "response_id"]
    attributes = struct(*STATION_ATTRIBUTES).alias("attributes")
    snapshots = checkpoint(
        get_readable_stations(responses).select(STATION_COL, *order_cols, attributes)
    )
    buckets = [
        build_time_bucket(snapshots.sparkSession, "fetched_at"),
        struct("fetched_at", *build_id_buckets("response_id")),
    ]
    series = Series(
        [STATION_COL],
        order_cols,
        buckets,
        build_hot_key_filter(snapshots, col(STATION_COL)),
    )

    with_previous = series.scan(snapshots, before=Previous(col("attributes")))
    has_changed = ~col("attributes").eqNullSafe(col("before"))
    versioned = series.scan(
        with_previous, version=Running(F.sum, has_changed.cast("int"))
    )

    # A response that starts a version also ends the previous one, so assign it to both groups.
    version = col("version")
    version_numbers = array_compact(
        array(version, when(has_changed & (version > 1), version - 1))
    )
    in_version = version == col("version_number")
    return (
        versioned.withColumn(
            "version_number", explode(version_numbers.cast("array<int>"))
        )
        .groupBy(STATION_COL, "version_number")
        .agg(
            any_value(when(in_version, col("attributes")), True).alias("attributes"),
            F.min("fetched_at").alias("valid_from"),
            F.min(when(~in_version, col("fetched_at"))).alias("valid_to"),
            count_if(in_version).alias("response_count"),
        )
        .select(
            STATION_COL,
            "version_number",
            "attributes.*",
            "valid_from",
            "valid_to",
            "response_count",
        )
    )


def group_station_aliases(responses: DataFrame) -> DataFrame:
    """Group ids that refer to the same station by linking each requested id to the returned id."""
    stations = get_readable_stations(responses)
    links = checkpoint(
        stations.select(
            col("requested_id").alias("a"), col(STATION_COL).alias("b")
        ).distinct()
    )
    ids = links.select(explode(array("a", "b")).alias("member")).distinct()
    groups = label_groups(ids.withColumn("node", col("member")), links)
    return groups.withColumnRenamed("member", "alias_id")
