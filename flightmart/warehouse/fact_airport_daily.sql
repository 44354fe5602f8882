WITH counted AS ${dated_flights}
SELECT *, row_number() OVER (ORDER BY ID_Aeropuerto, ID_Tiempo) AS ID_Operacion
FROM ${airport_day_measures}
