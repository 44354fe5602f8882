SELECT 'top_airlines' AS report, (row_number() OVER (ORDER BY total_vuelos DESC, aerolinea))::INT AS position,
       aerolinea AS subject, porcentaje AS measure, total_vuelos AS flights
FROM ${top_airlines}
UNION ALL
SELECT 'airport_delays', (row_number() OVER (ORDER BY retraso_promedio DESC, aeropuerto))::INT,
       aeropuerto::VARCHAR, retraso_promedio, NULL
FROM ${airport_delays}
UNION ALL
SELECT 'airline_cancellations', (row_number() OVER (ORDER BY porcentaje_cancelado DESC, aerolinea))::INT,
       aerolinea, porcentaje_cancelado, total_vuelos
FROM ${airline_cancellations}
UNION ALL
SELECT 'delays_by_hour', (row_number() OVER (ORDER BY hora NULLS LAST))::INT,
       hora::VARCHAR, retraso_promedio, cantidad_vuelos
FROM ${delays_by_hour}
UNION ALL
SELECT 'route_overruns', (row_number() OVER (ORDER BY diferencia DESC, origen, destino))::INT,
       origen || '-' || destino, diferencia, NULL
FROM ${route_overruns}
