"""Validation and ingestion of raw feeds into the shop's tables."""
