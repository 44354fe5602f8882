SELECT CarrierDelay AS Retraso_Aerolinea, WeatherDelay AS Retraso_Clima, NASDelay AS Retraso_Trafico_Aereo,
       SecurityDelay AS Retraso_Seguridad, LateAircraftDelay AS Retraso_Llegada_Tardia_Avion,
       DepDelayMinutes AS Retraso_Salida, ArrDelayMinutes AS Retraso_Llegada,
       row_number() OVER (ORDER BY src_order) AS ID_Retraso,
       DepDelayMinutes + ArrDelayMinutes + CarrierDelay + WeatherDelay + NASDelay + SecurityDelay
           AS Retraso_TotalMinutos,
       CASE WHEN Retraso_TotalMinutos = 0 THEN 'Sin Retraso' WHEN Retraso_TotalMinutos <= 15 THEN 'Retraso Leve'
            WHEN Retraso_TotalMinutos <= 60 THEN 'Retraso Moderado' ELSE 'Retraso Severo' END AS Retraso_Categoria
FROM ${clean_flights}
WHERE CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay IS NOT NULL
