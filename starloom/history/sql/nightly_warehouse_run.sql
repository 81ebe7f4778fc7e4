-- Stale runs are left out, and the history and the fact then follow from the remaining ones.
WITH fresh AS (
    SELECT run_no
    FROM build_runs JOIN trip_extracts USING (run_no)
    GROUP BY run_no, started_at
    HAVING max(loaded_at) >= started_at - INTERVAL 24 HOURS
),
seen AS (
    SELECT *,
           passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AS is_clean,
           row_number() OVER trip = 1 OR (
               loaded_at > max(loaded_at) OVER earlier AND first(loaded_at) OVER trip IS NOT NULL
           ) AS opens_version
    FROM trip_extracts JOIN fresh USING (run_no)
    WINDOW trip AS (PARTITION BY trip_id ORDER BY run_no),
           earlier AS (trip ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
marked AS (
    SELECT *, (SELECT max(loaded_at) FROM seen WHERE is_clean AND run_no < this.run_no) AS mark
    FROM seen AS this
    WHERE is_clean
),
fact AS (
    SELECT runs.run_no, fare_amount
    FROM build_runs AS runs JOIN marked ON marked.run_no <= runs.run_no
    WHERE mark IS NULL OR loaded_at > mark
    QUALIFY marked.run_no = max(marked.run_no) OVER (PARTITION BY runs.run_no, trip_id)
),
revenue AS (
    SELECT runs.run_no, pickup_datetime::DATE, sum(total_amount) AS total_revenue
    FROM build_runs AS runs
    JOIN marked ON marked.run_no = (SELECT max(run_no) FROM fresh WHERE run_no <= runs.run_no)
    GROUP BY ALL
)
SELECT run_no,
       if(run_no IN (FROM fresh), 'SUCCESS', 'SKIPPED') AS status,
       (SELECT count(*) FROM seen WHERE opens_version AND run_no <= runs.run_no) AS history_rows,
       (SELECT count(*) FROM fact WHERE run_no = runs.run_no) AS fact_rows,
       (SELECT count(*) FROM revenue WHERE run_no = runs.run_no) AS revenue_days,
       (SELECT coalesce(sum(fare_amount), 0) FROM fact WHERE run_no = runs.run_no) AS fact_fares,
       (SELECT coalesce(sum(total_revenue), 0) FROM revenue WHERE run_no = runs.run_no)
           AS total_revenue
FROM build_runs AS runs
