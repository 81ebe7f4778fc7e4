"""Warehouse ingestion: validated CSV loads, lookup tables and database extracts."""
