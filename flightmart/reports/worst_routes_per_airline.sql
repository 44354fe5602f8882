WITH routes AS (
    SELECT Reporting_Airline AS aerolinea, Origin AS origen, Dest AS destino, count(*) AS total_vuelos,
           round(avg(ActualElapsedTime - CRSElapsedTime)::DECIMAL(28, 10), 2)::DOUBLE AS diferencia
    FROM ${clean_flights}
    GROUP BY 1, 2, 3
    HAVING count(*) >= 5
)
SELECT aerolinea,
       (row_number() OVER (PARTITION BY aerolinea ORDER BY diferencia DESC, origen, destino))::INT AS position,
       origen, destino, total_vuelos, diferencia
FROM routes
QUALIFY position <= 10
