"""Cluster stations by their climate profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from windvane.functions.rounding import to_hundredths
from windvane.schemas import STATION_COL
from windvane.session import checkpoint

FEATURES = ["avg_temperature", "temperature_stddev", "avg_wind_speed", "avg_humidity"]

# A standard deviation across stations below this is rounding noise; treat the feature as constant.
_CONSTANT_TOLERANCE = 1e-9


def build_climate_profiles(readings: DataFrame) -> DataFrame:
    """Compute the four features for each station with temperature, wind and humidity readings."""
    features = [
        avg(to_hundredths("temperature")) / 100,
        stddev_pop("temperature"),
        avg(to_hundredths("wind_speed")) / 100,
        avg(to_hundredths("relative_humidity")) / 100,
    ]
    return (
        readings.groupBy(STATION_COL)
        .agg(*features)
        .toDF(STATION_COL, *FEATURES)
        .dropna()
    )


def cluster_stations(
    readings: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Return each station's profile with a ``cluster_id`` from k-means on standardised features."""
    profiles = checkpoint(build_climate_profiles(readings))
    moments = (struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURES)
    feature_stats = profiles.agg(*moments).first()

    def standardise(name: str) -> Column:
        mean, stddev = feature_stats[name]
        return (
            (col(name) - mean) / stddev
            if (stddev or 0) > _CONSTANT_TOLERANCE
            else lit(0.0)
        )

    feature_array = array(*map(standardise, FEATURES))
    # MLlib fails if k exceeds the number of distinct points.
    num_clusters = min(num_clusters, profiles.select(feature_array).distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))
    dataset = profiles.withColumn("features", array_to_vector(feature_array))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=40, tol=0.01, predictionCol="cluster_id"
    )
    return kmeans.fit(dataset).transform(dataset).drop("features")
