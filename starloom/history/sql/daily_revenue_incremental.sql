WITH raw_trips AS (
    SELECT * FROM trip_extracts WHERE run_no = (SELECT max(run_no) FROM trip_extracts)
)
SELECT * FROM ${daily_revenue}
