"""Warehouse models (staging views, dimensions, facts, marts) and the builds that write them."""
