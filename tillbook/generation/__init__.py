"""Reproducible synthetic retail data at any scale."""
