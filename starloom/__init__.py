"""Starloom: PySpark jobs to load, model, version and validate a trip and order data warehouse."""

__version__ = "0.1.0"
