WITH sources AS (SELECT * FROM ${incremental_sources}),
judged AS (
    SELECT *,
           EXISTS (
               SELECT 1 FROM sources
               WHERE taken AND trip_id = this.trip_id AND run_no < this.run_no
           ) AS stored
    FROM sources AS this
)
SELECT runs.run_no,
       (SELECT max(loaded_at) FROM sources WHERE taken AND run_no < runs.run_no) AS high_water,
       count(trip_id) AS source_rows,
       count(*) FILTER (taken AND NOT stored) AS inserted_rows,
       count(*) FILTER (taken AND stored) AS replaced_rows,
       count(*) FILTER (NOT taken AND NOT stored) AS missed_rows,
       (SELECT count(DISTINCT trip_id) FROM sources WHERE taken AND run_no <= runs.run_no)
           AS target_rows
FROM ${extract_runs} AS runs
LEFT JOIN judged USING (run_no)
GROUP BY runs.run_no
