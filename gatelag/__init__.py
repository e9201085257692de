"""Spark jobs that clean flight records and predict departure delays."""

__version__ = "0.1.0"
