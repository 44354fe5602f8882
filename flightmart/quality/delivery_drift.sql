WITH cells AS MATERIALIZED (
    SELECT file_id, column_name, value, count(*) AS records
    FROM ${good_records} UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        DepDelayMinutes, ArrDelayMinutes, TaxiOut, TaxiIn, CRSElapsedTime, ActualElapsedTime, Distance
    ))
    GROUP BY ALL
), sides AS (
    SELECT files.file_id, column_name, value, sum(if(cells.file_id = files.file_id, records, 0)) AS own,
           sum(if(cells.file_id < files.file_id, records, 0)) AS earlier
    FROM (SELECT DISTINCT file_id FROM cells) AS files JOIN cells ON cells.file_id <= files.file_id
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(sum(own) OVER up_to / nullif(sum(own) OVER whole, 0)
                  - sum(earlier) OVER up_to / nullif(sum(earlier) OVER whole, 0)) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY file_id, column_name, value IS NULL), up_to AS (whole ORDER BY value)
)
SELECT file_id, column_name, sum(if(value IS NULL, 0, own))::BIGINT AS file_values,
       sum(if(value IS NULL, 0, earlier))::BIGINT AS baseline_values, 1 - file_values / sum(own) AS null_share,
       1 - baseline_values / nullif(sum(earlier), 0) AS baseline_null_share, max(gap) FILTER (value IS NOT NULL) AS ks_distance
FROM gaps
GROUP BY 1, 2
