WITH RECURSIVE links AS (
    SELECT a.trip_id AS a, b.trip_id AS b
    FROM raw_trips AS a
    JOIN raw_trips AS b USING (trip_distance, total_amount)
    WHERE a.trip_id <> b.trip_id
        AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 60000000
        AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 60000000
),
reachable AS (
    SELECT a, b FROM links
    UNION
    SELECT reachable.a, links.b FROM reachable JOIN links ON links.a = reachable.b
)
SELECT a AS trip_id, min(b) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY a
