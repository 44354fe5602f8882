SELECT file_id, position, name AS column_name, count(*) - count(value) AS null_values, count(value) AS filled_values,
       CASE WHEN count(*) = count(try_cast(value AS BIGINT)) FILTER (regexp_full_match(value, '[+-]?\d+')) THEN 'bigint'
            WHEN count(value) = count(number) THEN 'double' ELSE 'string' END AS inferred_type
FROM (FROM ${record_fields} QUALIFY count(fault) OVER (PARTITION BY line_id) = 0)
GROUP BY 1, 2, 3
