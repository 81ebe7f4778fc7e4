-- The source rows of every incremental run, and whether their run takes them.
WITH sources AS (
    SELECT run_no, trip_id, pickup_datetime, trip_distance, fare_amount,
           sign(tip) * ((20000 * abs(tip) + fare) // (2 * fare)) / 100 AS tip_percentage,
           loaded_at
    FROM (
        SELECT *,
               (tip_amount::DECIMAL(38, 2) * 100)::HUGEINT AS tip,
               (fare_amount::DECIMAL(38, 2) * 100)::HUGEINT AS fare
        FROM trip_extracts
        WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0
    )
),
marked AS (
    SELECT *, (SELECT max(loaded_at) FROM sources WHERE run_no < this.run_no) AS mark
    FROM sources AS this
)
SELECT * EXCLUDE (mark), mark IS NULL OR (loaded_at > mark) IS TRUE AS taken FROM marked
