"""End-to-end jobs and reports, composed from the operators.

Every function taking ``(spark, data_dir)`` runs one job over a data folder (see
``tillwatch.sources.dataset``) and returns its result. A job that writes tables takes their
location as an additional argument, which defaults to a scratch folder.

Each plan has a matching ``*_sql`` module with an independent reference implementation in DuckDB
SQL. The tests compare the two.
"""
