"""Tillbook: Spark jobs for retail data ingestion, maintenance, reporting and monitoring."""

__version__ = "0.1.0"
