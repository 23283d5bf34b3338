"""Load, validate and analyse weather-station observations on Apache Spark."""

__version__ = "0.1.0"
