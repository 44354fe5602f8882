SELECT Reporting_Airline, count(*) AS row_count, count(*) - count(day) AS undated_rows,
       min(day) AS first_day, max(day) AS last_day, count(*) FILTER (DepDelayMinutes > 15) AS major_delays,
       sum(ArrTime - DepTime) AS total_duration
FROM (FROM ${judged_raw} UNION ALL BY NAME FROM ${judged_feed})
WHERE is_clean
GROUP BY 1
