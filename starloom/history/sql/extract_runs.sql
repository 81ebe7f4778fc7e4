SELECT run_no,
       row_number() OVER (ORDER BY run_no) AS position,
       lead(run_no) OVER (ORDER BY run_no) AS next_run
FROM (SELECT DISTINCT run_no FROM trip_extracts)
