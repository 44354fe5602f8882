SELECT Reporting_Airline AS aerolinea, count(*) AS total_vuelos, count(*) FILTER (Cancelled = 1) AS vuelos_cancelados,
       round((100 * vuelos_cancelados / total_vuelos)::DECIMAL(28, 10), 2)::DOUBLE AS porcentaje_cancelado
FROM ${clean_flights}
GROUP BY 1
ORDER BY 4 DESC, 1
LIMIT 5
