WITH airports AS ${dim_airport},
flagged AS (
    SELECT *, Diverted = 1 AND Div1AirportID IS NOT NULL AND CRSArrTime IS NOT NULL AS has_diversion,
           CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay IS NOT NULL AS has_delay
    FROM ${clean_flights}
)
SELECT row_number() OVER (ORDER BY src_order) AS ID_Vuelo, FlightDate AS ID_Tiempo, airline.ID_Aerolinea,
       origin_airport.ID_Aeropuerto AS ID_Aeropuerto_Origen,
       (SELECT min(ID_Aeropuerto) FROM airports WHERE Codigo_Aeropuerto = DestAirportID) AS ID_Aeropuerto_Destino,
       ID_Cancelacion,
       CASE WHEN has_diversion THEN row_number() OVER (PARTITION BY has_diversion ORDER BY src_order) END
           AS ID_Desviacion,
       CASE WHEN has_delay THEN row_number() OVER (PARTITION BY has_delay ORDER BY src_order) END AS ID_Retraso
FROM flagged
JOIN ${dim_airline} AS airline
    ON Codigo_IATA = Reporting_Airline AND DOT_ID IS NOT DISTINCT FROM DOT_ID_Reporting_Airline
JOIN airports AS origin_airport
    ON Codigo_Aeropuerto = OriginAirportID AND Nombre_Aeropuerto = Origin
    AND Ciudad IS NOT DISTINCT FROM OriginCityName AND Estado IS NOT DISTINCT FROM OriginState
    AND WAC_Code IS NOT DISTINCT FROM OriginWac
LEFT JOIN ${dim_cancellation} USING (CancellationCode)
