WITH banded AS (
    SELECT trip_id, floor(trip_distance)::BIGINT AS mile_band, fare_amount FROM ${clean_trips}
),
quartiles AS (
    SELECT mile_band,
           list_sort(list(fare_amount))[(count(*) + 3) // 4] AS q1,
           list_sort(list(fare_amount))[(3 * count(*) + 3) // 4] AS q3
    FROM banded
    GROUP BY mile_band
)
SELECT trip_id, mile_band, fare_amount, q1, q3, if(fare_amount < q1, 'low', 'high') AS side
FROM banded
JOIN quartiles USING (mile_band)
WHERE fare_amount NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
