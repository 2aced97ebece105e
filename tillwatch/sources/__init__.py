"""Data sources and sinks: schemas, files, keyed tables and message logs."""
