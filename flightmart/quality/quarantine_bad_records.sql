SELECT line_id, file_id, line_number, ['malformed', 'bad_number', 'missing_integer'][min(fault)] AS reason,
       CASE WHEN min(fault) > 1 THEN first(name ORDER BY fault NULLS LAST, position) END AS bad_column,
       max(record_text) AS record_text
FROM ${record_fields}
GROUP BY 1, 2, 3
HAVING min(fault) IS NOT NULL
