WITH legs AS (
    FROM ${dated_flights}
    WHERE Tail_Number IS NOT NULL
    QUALIFY src_order = max(src_order) OVER (PARTITION BY Tail_Number, FlightDate, CRSDepTime)
),
spaced AS (
    SELECT *, FlightDate - lag(FlightDate) OVER (PARTITION BY Tail_Number ORDER BY FlightDate) - 1 AS idle_days
    FROM legs
)
SELECT Tail_Number, date_trunc('month', FlightDate)::DATE AS month_start, count(*) AS legs,
       count(DISTINCT FlightDate) AS active_days, sum(ActualElapsedTime) / 60 AS block_hours,
       block_hours / active_days AS hours_per_active_day, greatest(max(idle_days), 0)::INT AS longest_idle_days
FROM spaced
GROUP BY 1, 2
