"""Profiling, integrity checks, duplicate detection and sampling for the shop data."""
