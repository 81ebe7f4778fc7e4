SELECT run_no, trip_id, pickup_datetime, fare_amount, tip_amount, total_amount, valid_from, valid_to
FROM build_runs
JOIN ${trip_history_snapshot} AS history
    ON valid_from <= started_at AND started_at < coalesce(valid_to, 'infinity')
