"""Business reports for the order and trip star schemas."""
