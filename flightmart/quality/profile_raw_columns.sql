WITH described AS (
    SELECT column_name, column_type != 'VARCHAR' AS is_numeric
    FROM (DESCRIBE flights_raw) WHERE column_name != 'src_order'
),
texts AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (src_order, day, is_clean))::VARCHAR FROM ${judged_raw})
    ON COLUMNS(*) INTO NAME column_name VALUE content
),
cells AS (
    SELECT *, CASE WHEN is_numeric THEN try_cast(content AS DOUBLE) + 0 END AS number
    FROM described LEFT JOIN texts USING (column_name)
)
SELECT column_name, (SELECT count(*) FROM flights_raw) - count(content) AS missing_values,
       if(is_numeric, count(DISTINCT number), count(DISTINCT content)) AS distinct_values,
       CASE WHEN is_numeric THEN count(*) FILTER (number < 0) END AS negative_values,
       min(number) AS min_value, max(number) AS max_value,
       CASE WHEN NOT is_numeric THEN max(length(content))::INT END AS max_length
FROM cells
GROUP BY column_name, is_numeric
