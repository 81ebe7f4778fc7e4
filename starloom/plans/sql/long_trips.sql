SELECT * FROM ${clean_trips} WHERE trip_distance > 10
