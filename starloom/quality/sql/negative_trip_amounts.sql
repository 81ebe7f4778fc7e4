SELECT trip_id, COLUMNS('.*_amount')
FROM ${clean_trips}
WHERE least(fare_amount, tip_amount, total_amount) < 0
