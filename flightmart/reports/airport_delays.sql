SELECT OriginAirportID AS aeropuerto, round(avg(ArrDelayMinutes)::DECIMAL(28, 10), 2)::DOUBLE AS retraso_promedio
FROM ${clean_flights}
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 10
