"""Card-fraud detection on Apache Spark: features, models, real-time scoring, ledger and reporting."""

__version__ = "0.1.0"
