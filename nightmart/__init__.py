"""Nightly marketing reporting on Spark: ingest feeds, build marts, validate them and alert."""

__version__ = "0.1.0"
