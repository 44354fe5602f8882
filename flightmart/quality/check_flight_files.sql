WITH expected AS (
    SELECT list(column_name) AS names FROM (DESCRIBE flights_raw) WHERE column_name != 'src_order'
),
headers AS (
    SELECT file_id, list_has_any(fields, ['', 'Unnamed: 0']) AS has_index,
           [name FOR name IN names IF name NOT IN fields] AS missing,
           list_distinct([name FOR name IN fields IF name NOT IN names AND name NOT IN ('', 'Unnamed: 0')]) AS extra
    FROM ${split_lines}, expected
    WHERE line_number = 1
),
counts AS (
    SELECT file_id, count(DISTINCT line_id) AS records, count(DISTINCT line_id) FILTER (fault IS NOT NULL) AS bad
    FROM ${record_fields} GROUP BY 1
)
SELECT file_id, file_name, has_index,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
       coalesce(records, 0) AS records, coalesce(bad, 0) AS bad_records,
       bad_records = 0 AND list_has_all(['Year', 'Quarter', 'Month', 'DayofMonth', 'DayOfWeek', 'Tail_Number',
                                         'Flight_Number_Reporting_Airline'], missing) AS passed
FROM flight_files JOIN headers USING (file_id) LEFT JOIN counts USING (file_id)
