"""Readers for external data: source tables, CSV deliveries, lookup tables and databases."""
