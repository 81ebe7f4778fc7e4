"""Change tracking: the incremental fact table, SCD Type 2 histories and change feeds."""
