-- The header (line 1) and every non-empty line of the listed files, decoded and split into unquoted fields.
WITH texts AS (
    SELECT file_id, NULL AS line_id, 1 AS line_number, header_line AS record_text FROM flight_files
    UNION ALL
    SELECT file_id, line_id, 1 + row_number() OVER (PARTITION BY file_id ORDER BY line_id),
           coalesce(array_to_string([chr(('0x' || code)::INT)
                                     FOR code IN regexp_extract_all(hex(line_bytes), '..')], ''), '')
    FROM flight_lines SEMI JOIN flight_files USING (file_id)
)
SELECT *, regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS well_quoted,
       [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS fields
FROM texts
WHERE line_number = 1 OR record_text != ''
