SELECT * FROM ${trip_history_snapshot}
