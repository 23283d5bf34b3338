"""Structured Streaming jobs.

None of these jobs uses a watermark. A watermark is global across stations, so an up-to-date station
would cause a lagging station's readings to be treated as late data, and a correction may arrive
days after the original reading. Per-station and per-window state is kept in Spark's state store;
per-reading state is kept in Parquet.
"""
