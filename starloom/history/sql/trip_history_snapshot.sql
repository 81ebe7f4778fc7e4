SELECT * EXCLUDE (run_no) FROM ${trip_versions}
