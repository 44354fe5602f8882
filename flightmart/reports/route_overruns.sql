SELECT Origin AS origen, Dest AS destino,
       round(avg(ActualElapsedTime)::DECIMAL(28, 10), 2)::DOUBLE AS tiempo_real,
       round(avg(CRSElapsedTime)::DECIMAL(28, 10), 2)::DOUBLE AS tiempo_planificado,
       round(avg(ActualElapsedTime - CRSElapsedTime)::DECIMAL(28, 10), 2)::DOUBLE AS diferencia
FROM ${clean_flights}
GROUP BY 1, 2
ORDER BY 5 DESC, 1, 2
LIMIT 10
