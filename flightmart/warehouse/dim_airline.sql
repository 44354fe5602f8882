WITH vuelos AS ${clean_flights},
members AS (
    SELECT Reporting_Airline AS Codigo_IATA, DOT_ID_Reporting_Airline AS DOT_ID,
           row_number() OVER (ORDER BY min(src_order)) AS ID_Aerolinea
    FROM vuelos GROUP BY 1, 2
),
measures AS (
    SELECT Reporting_Airline AS Codigo_IATA, avg(Cancelled) AS Promedio_Cancelaciones,
           (avg(DepDelayMinutes) + avg(ArrDelayMinutes)) / 2 AS Tiempo_Promedio_Retraso
    FROM vuelos GROUP BY 1
)
FROM members JOIN measures USING (Codigo_IATA)
