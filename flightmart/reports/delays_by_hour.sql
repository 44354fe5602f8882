SELECT CASE WHEN floor(DepTime) % 100 < 60 THEN floor(DepTime / 100)::INT END AS hora,
       round(avg(DepDelayMinutes)::DECIMAL(28, 10), 2)::DOUBLE AS retraso_promedio, count(*) AS cantidad_vuelos
FROM ${clean_flights}
WHERE DepTime BETWEEN 0 AND 2359
GROUP BY 1
ORDER BY 1 NULLS LAST
