WITH complete AS (
    SELECT Reporting_Airline AS airline, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
    FROM ${clean_flights}
    WHERE CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay IS NOT NULL
)
SELECT airline, cause, count(*) FILTER (minutes > 0) AS affected_flights, sum(greatest(minutes, 0)) AS delay_minutes,
       delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY airline), 0) AS share
FROM (UNPIVOT complete ON COLUMNS(* EXCLUDE (airline)) INTO NAME cause VALUE minutes)
GROUP BY 1, 2
