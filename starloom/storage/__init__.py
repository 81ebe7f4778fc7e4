"""Storage layer: warehouse tables, views, exports and scratch space."""
