"""Data sources and sinks: input tables, the observation service, landing folders and the store."""
