WITH records AS (
    SELECT file_id, min(file_id) OVER (PARTITION BY flight) AS first_file_id,
           count(*) OVER (PARTITION BY file_id) AS file_records
    FROM (SELECT file_id, row(*COLUMNS(* EXCLUDE (file_id, line_id, header))) AS flight FROM ${good_records})
)
SELECT file_id, first_file_id, count(*) AS resent_records, count(*) / any_value(file_records) AS share
FROM records
WHERE first_file_id < file_id
GROUP BY 1, 2
