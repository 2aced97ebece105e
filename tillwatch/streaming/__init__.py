"""Structured Streaming jobs: the scorer, the ledger and the merchant rollups."""
