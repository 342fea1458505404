"""Migrate a relational database from one schema version to the next, on Spark."""

__version__ = "0.1.0"
