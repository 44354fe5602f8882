WITH months AS (
    SELECT Reporting_Airline AS airline, date_trunc('month', FlightDate)::DATE AS month_start, count(*) AS flights,
           count(*) FILTER (DepDelayMinutes <= 15) AS on_time, 100 * on_time / flights AS pct
    FROM ${dated_flights}
    GROUP BY 1, 2
)
SELECT airline, month_start, flights, 100 * flights / sum(flights) OVER (PARTITION BY month_start) AS traffic_pct,
       pct AS on_time_pct,
       (SELECT 1 + count(*) FROM months AS rival
        WHERE rival.month_start = own.month_start AND rival.on_time * own.flights > own.on_time * rival.flights)::INT
           AS on_time_rank,
       (SELECT pct FROM months WHERE airline = own.airline AND month_start = own.month_start - INTERVAL 1 MONTH)
           AS previous_month_pct,
       (SELECT pct FROM months WHERE airline = own.airline AND month_start = own.month_start - INTERVAL 1 YEAR)
           AS previous_year_pct
FROM months AS own
