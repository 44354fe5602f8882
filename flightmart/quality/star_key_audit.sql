WITH fact AS ${fact_flights},
airports AS ${dim_airport},
links AS (
    SELECT 'ID_Tiempo' AS fact_column, ID_Tiempo IS NULL AS is_null,
           (SELECT count(*) FROM ${dim_date} WHERE ID_Tiempo = fact.ID_Tiempo) AS matches FROM fact
    UNION ALL SELECT 'ID_Aerolinea', ID_Aerolinea IS NULL,
           (SELECT count(*) FROM ${dim_airline} WHERE Codigo_IATA = fact.ID_Aerolinea) FROM fact
    UNION ALL SELECT 'ID_Aeropuerto_Origen', ID_Aeropuerto_Origen IS NULL,
           (SELECT count(*) FROM airports WHERE Codigo_Aeropuerto = ID_Aeropuerto_Origen) FROM fact
    UNION ALL SELECT 'ID_Aeropuerto_Destino', ID_Aeropuerto_Destino IS NULL,
           (SELECT count(*) FROM airports WHERE Codigo_Aeropuerto = ID_Aeropuerto_Destino) FROM fact
    UNION ALL SELECT 'ID_Retraso', ID_Retraso IS NULL,
           (SELECT count(*) FROM ${dim_delay} WHERE ID_Retraso = fact.ID_Retraso) FROM fact
    UNION ALL SELECT 'ID_Cancelacion', ID_Cancelacion IS NULL,
           (SELECT count(*) FROM ${dim_cancellation} WHERE ID_Cancelacion = fact.ID_Cancelacion) FROM fact
    UNION ALL SELECT 'ID_Desviacion', ID_Desviacion IS NULL,
           (SELECT count(*) FROM ${dim_diversion} WHERE ID_Desviacion = fact.ID_Desviacion) FROM fact
)
SELECT fact_column, count(*) FILTER (is_null) AS null_keys, count(*) FILTER (NOT is_null AND matches = 0) AS orphans,
       count(*) FILTER (matches = 1) AS matched_once, count(*) FILTER (matches > 1) AS matched_many,
       coalesce(sum(matches), 0)::BIGINT AS joined_rows
FROM unnest(['ID_Tiempo', 'ID_Aerolinea', 'ID_Aeropuerto_Origen', 'ID_Aeropuerto_Destino', 'ID_Retraso',
             'ID_Cancelacion', 'ID_Desviacion']) AS every_link (fact_column)
LEFT JOIN links USING (fact_column)
GROUP BY 1
