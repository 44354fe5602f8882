WITH scheduled AS (
    SELECT Reporting_Airline AS airline, Cancelled, coalesce(label, 'Indefinido') AS reason,
           CASE WHEN month(day) IN (12, 1, 2) THEN 'Invierno' WHEN month(day) <= 5 THEN 'Primavera'
                WHEN month(day) <= 8 THEN 'Verano' ELSE 'Otoño' END AS season,
           count(*) OVER (PARTITION BY airline, season) AS scheduled_flights
    FROM ${judged_raw} LEFT JOIN ${cancellation_labels} USING (CancellationCode)
    WHERE Reporting_Airline IS NOT NULL AND day IS NOT NULL
)
SELECT airline, season, reason, count(*) AS cancelled_flights, scheduled_flights,
       100 * count(*) / scheduled_flights AS cancelled_pct
FROM scheduled
WHERE Cancelled = 1
GROUP BY airline, season, reason, scheduled_flights
