"""Structured Streaming versions of the recurring jobs that keep warehouse tables up to date."""
