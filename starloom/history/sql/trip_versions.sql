-- Follows each trip from one version to the first later run that has a newer load time.
WITH RECURSIVE versions AS (
    (SELECT * FROM trip_extracts QUALIFY run_no = min(run_no) OVER (PARTITION BY trip_id))
    UNION ALL
    (
        SELECT later.*
        FROM versions
        JOIN trip_extracts AS later ON later.trip_id = versions.trip_id
        WHERE later.run_no > versions.run_no AND later.loaded_at > versions.loaded_at
        QUALIFY later.run_no = min(later.run_no) OVER (PARTITION BY later.trip_id)
    )
)
SELECT *,
       md5(concat(trip_id, '|', loaded_at)) AS scd_id,
       loaded_at AS updated_at,
       loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY trip_id ORDER BY run_no) AS valid_to
FROM versions
