"""Estimate relative humidity for readings where it is missing."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, least, lit

from windvane.functions.clock import timestamp_lit
from windvane.models.linear import clip, fit_linear
from windvane.schemas import READING_KEY, TIMESTAMP_COL

# The Magnus formula's coefficients over water, from Alduchov and Eskridge (1996).
MAGNUS_FACTOR = 17.625
MAGNUS_OFFSET_CELSIUS = 243.04


def _log_vapour_pressure(celsius: Column) -> Column:
    return MAGNUS_FACTOR * celsius / (MAGNUS_OFFSET_CELSIUS + celsius)


def estimate_humidity(readings: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Estimate humidity for readings outside the training set that have temperature and dewpoint.

    The main feature is physics-based: the ratio of the vapour pressures at the dewpoint and at
    the air temperature. A linear regression calibrates it against the network's measured humidity.
    """
    temperature, dewpoint = (
        clip(col(name), -100.0, 70.0) for name in ("temperature", "dewpoint")
    )
    saturation = exp(_log_vapour_pressure(dewpoint) - _log_vapour_pressure(temperature))
    features = {
        "saturation": least(saturation, lit(1.0)),
        "depression": clip(temperature - dewpoint, 0.0, 25.0),
        "air": clip(temperature, -40.0, 45.0),
    }
    dataset = readings.dropna(subset=["temperature", "dewpoint"]).withColumns(features)
    humidity = col("relative_humidity")
    is_training = (
        col(TIMESTAMP_COL) < timestamp_lit(training_cutoff)
    ) & humidity.isNotNull()

    estimate = fit_linear(
        dataset.filter(is_training), features, clip(humidity, 0.0, 100.0)
    )
    return (
        dataset.filter(~is_training)
        .select(
            *READING_KEY, humidity, F.round(estimate, 2).alias("estimated_humidity")
        )
        .withColumn("estimated_humidity", clip(col("estimated_humidity"), 0.0, 100.0))
    )
