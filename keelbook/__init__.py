"""Keelbook: master-data sync and small-business reporting on Apache Spark."""

__version__ = "0.1.0"
