-- The airport-day measures over the enclosing statement's `counted` flights.
SELECT OriginAirportID AS ID_Aeropuerto, FlightDate AS ID_Tiempo,
       count(*) AS Vuelos_Atendidos, sum(Cancelled)::BIGINT AS Vuelos_Cancelados,
       avg(DepDelayMinutes) AS Retrasos_Promedio_Salida, avg(ArrDelayMinutes) AS Retrasos_Promedio_Llegada,
       sum(TaxiOut) AS Total_TaxiOut, sum(TaxiIn) AS Total_TaxiIn,
       coalesce(sum(CarrierDelay), 0) AS Retrasos_Aerolinea,
       coalesce(sum(WeatherDelay), 0) AS Retrasos_Clima,
       coalesce(sum(NASDelay), 0) AS Retrasos_Trafico_Aereo,
       coalesce(sum(SecurityDelay), 0) AS Retrasos_Seguridad,
       coalesce(sum(LateAircraftDelay), 0) AS Retrasos_Llegada_Tardia_Avion,
       count(*) FILTER (DepDelayMinutes > 60) AS Retrasos_Severos,
       (avg(DepDelayMinutes) + avg(ArrDelayMinutes)) / 2 AS Retrasos_Promedio_Total
FROM counted
GROUP BY ALL
