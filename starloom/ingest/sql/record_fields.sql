-- Every record with its fields as text, found through the header of its file.
WITH texts AS (
    SELECT file_id, NULL AS line_no, header_line AS line_text FROM trip_files
    UNION ALL
    SELECT file_id, line_no, line_text FROM trip_lines WHERE line_text <> ''
),
split AS (
    SELECT *, regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS fields
    FROM texts
),
cells AS (
    SELECT file_id, line_no, line_text, position,
           nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') AS value
    FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS position FROM split)
),
header AS (
    SELECT file_id, value AS name, max(position) AS position
    FROM cells
    WHERE line_no IS NULL
    GROUP BY file_id, value
)
SELECT file_id, line_no, line_text,
       max(value) FILTER (name = 'trip_id') AS trip_id,
       max(value) FILTER (name = 'pickup_datetime') AS pickup_datetime,
       max(value) FILTER (name = 'dropoff_datetime') AS dropoff_datetime,
       max(value) FILTER (name = 'passenger_count') AS passenger_count,
       max(value) FILTER (name = 'trip_distance') AS trip_distance,
       max(value) FILTER (name = 'fare_amount') AS fare_amount,
       max(value) FILTER (name = 'tip_amount') AS tip_amount,
       max(value) FILTER (name = 'total_amount') AS total_amount
FROM cells
LEFT JOIN header USING (file_id, position)
WHERE line_no IS NOT NULL AND file_id IN (SELECT file_id FROM trip_files)
GROUP BY file_id, line_no, line_text
