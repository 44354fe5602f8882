-- The rows of the enclosing statement's `numbered` in the shape of the flight fact.
SELECT FlightDate AS FechaVuelo, OriginAirportID AS ID_Aeropuerto_Origen, DestAirportID AS ID_Aeropuerto_Destino,
       Reporting_Airline AS ID_Aerolinea, Distance AS Distancia,
       CRSDepTime AS HoraSalidaProgramada, DepTime AS HoraSalidaReal,
       CRSArrTime AS HoraLlegadaProgramada, ArrTime AS HoraLlegadaReal,
       CRSElapsedTime AS DuracionPlanificada, ActualElapsedTime AS DuracionReal,
       Cancelled AS Cancelado, Diverted AS Desviado, TaxiOut, TaxiIn, ID_Vuelo, FlightDate AS ID_Tiempo,
       (DepDelayMinutes > 15)::INT AS RetrasoFlag,
       CASE WHEN DepDelayMinutes > 0 THEN ID_Vuelo END AS ID_Retraso,
       CASE WHEN Cancelled = 1 THEN ID_Vuelo END AS ID_Cancelacion,
       CASE WHEN Diverted = 1 THEN ID_Vuelo END AS ID_Desviacion
FROM numbered
