"""Merge overlapping vendor feeds of professional profiles into one canonical table with Spark."""

__version__ = "0.1.0"
