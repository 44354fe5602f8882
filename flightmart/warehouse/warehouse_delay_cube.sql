WITH flights AS (
    SELECT Reporting_Airline AS airline, OriginState AS origin_state,
           ['Invierno', 'Primavera', 'Verano', 'Otoño'][month(FlightDate) % 12 // 3 + 1] AS season,
           CASE WHEN LateAircraftDelay IS NOT NULL
                THEN DepDelayMinutes + ArrDelayMinutes + CarrierDelay + WeatherDelay + NASDelay + SecurityDelay END AS total,
           CASE WHEN total = 0 THEN 'Sin Retraso' WHEN total <= 15 THEN 'Retraso Leve'
                WHEN total <= 60 THEN 'Retraso Moderado' WHEN total > 60 THEN 'Retraso Severo' END AS delay_category,
           RetrasoImportante, OriginAirportID, DestAirportID
    FROM ${clean_flights}
)
SELECT grouping(airline, origin_state, season, delay_category)::INT AS rolled_up,
       airline, origin_state, season, delay_category, count(*) AS flights, sum(RetrasoImportante)::BIGINT AS major_delays,
       count(DISTINCT described) AS destinations, avg(total) AS mean_total_delay
FROM flights LEFT JOIN (SELECT DISTINCT OriginAirportID AS described FROM flights) ON described = DestAirportID
GROUP BY CUBE (airline, origin_state, season, delay_category)
HAVING count(*) > 0
