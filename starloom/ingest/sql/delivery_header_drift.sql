WITH headers AS (
    SELECT file_id,
           [
               if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
               FOR field
               IN regexp_extract_all(',' || header_line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
           ] AS header,
           [name FOR name, position IN header IF list_position(header, name) = position] AS names,
           [
               'trip_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count',
               'trip_distance', 'fare_amount', 'tip_amount', 'total_amount'
           ] AS expected
    FROM trip_files
)
SELECT file_id,
       array_to_string([name FOR name IN expected IF name NOT IN names], ',') AS missing_fields,
       array_to_string([name FOR name IN names IF name NOT IN expected], ',') AS extra_fields,
       [name FOR name IN names IF name IN expected] <> [name FOR name IN expected IF name IN names]
           AS is_reordered,
       row_count AS records
FROM headers
JOIN ${delivery_sizes} AS sizes USING (file_id)
WHERE header <> expected
