"""Fraud classification, anomaly scoring and hyperparameter search on Spark."""
