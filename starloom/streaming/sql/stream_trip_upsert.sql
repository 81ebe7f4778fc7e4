SELECT * EXCLUDE (run_no, taken)
FROM ${incremental_sources}
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC NULLS LAST, run_no) = 1
