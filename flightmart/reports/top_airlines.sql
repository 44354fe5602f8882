SELECT Reporting_Airline AS aerolinea, count(*) AS total_vuelos,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(28, 10), 2)::DOUBLE AS porcentaje
FROM ${clean_flights}
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 5
