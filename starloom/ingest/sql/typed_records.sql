-- Every record with its typed values, null where a field does not parse, and its text fields.
SELECT file_id, line_no, line_text,
       try_cast(regexp_extract(trip_id, '^ *([+-]?\d+) *\z', 1) AS BIGINT) AS trip_id,
       if(
           regexp_full_match(
               COLUMNS('.*_datetime'), '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d'
           ) AND COLUMNS('.*_datetime') >= '0001',
           try_strptime(COLUMNS('.*_datetime'), '%Y-%m-%d %H:%M:%S'),
           NULL
       ),
       try_cast(regexp_extract(passenger_count, '^ *([+-]?\d+) *\z', 1) AS INTEGER)
           AS passenger_count,
       try_cast(
           regexp_extract(
               COLUMNS('trip_distance|.*_amount'),
               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *\z',
               1
           ) AS DECIMAL(12, 2)
       ),
       text
FROM ${record_fields} AS text
