"""Models trained on the warehouse's trips and orders. Each is fitted on all eligible rows."""
