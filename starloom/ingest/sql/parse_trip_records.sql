SELECT *, date_sub('minute', pickup_datetime, dropoff_datetime)::INTEGER AS trip_duration_min
FROM (SELECT * EXCLUDE (line_text, text) FROM ${typed_records})
WHERE COLUMNS(*) IS NOT NULL
