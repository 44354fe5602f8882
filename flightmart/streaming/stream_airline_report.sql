SELECT Reporting_Airline AS aerolinea, count(*) AS total_vuelos,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(28, 10), 2)::DOUBLE AS porcentaje,
       count(*) FILTER (Cancelled = 1) AS vuelos_cancelados,
       round((100 * vuelos_cancelados / total_vuelos)::DECIMAL(28, 10), 2)::DOUBLE AS porcentaje_cancelado
FROM ${latest_messages}
GROUP BY 1
