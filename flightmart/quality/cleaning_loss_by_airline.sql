SELECT Reporting_Airline AS airline, count(*) AS raw_flights,
       count(*) FILTER (Cancelled = 1) AS raw_cancelled, count(*) FILTER (Diverted = 1) AS raw_diverted,
       count(*) FILTER (is_clean) AS clean_flights,
       count(*) FILTER (is_clean AND Cancelled = 1) AS clean_cancelled,
       count(*) FILTER (is_clean AND Diverted = 1) AS clean_diverted,
       100 * raw_cancelled / raw_flights AS raw_cancelled_pct,
       100 * clean_cancelled / nullif(clean_flights, 0) AS clean_cancelled_pct
FROM ${judged_raw}
GROUP BY 1
