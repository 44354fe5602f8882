SELECT Div1AirportID AS ID_Aeropuerto_Desviado, ArrTime AS Hora_Nueva_Llegada, CRSArrTime,
       row_number() OVER (ORDER BY src_order) AS ID_Desviacion, ArrTime - CRSArrTime AS Retraso_Desviacion
FROM ${clean_flights}
WHERE Diverted = 1 AND Div1AirportID IS NOT NULL AND CRSArrTime IS NOT NULL
