"""Declarative data quality checks for the warehouse, and audits of its sources and loads."""
