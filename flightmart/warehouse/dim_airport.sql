WITH vuelos AS ${clean_flights},
members AS (
    SELECT OriginAirportID AS Codigo_Aeropuerto, Origin AS Nombre_Aeropuerto, OriginCityName AS Ciudad,
           OriginState AS Estado, OriginWac AS WAC_Code, row_number() OVER (ORDER BY min(src_order)) AS ID_Aeropuerto
    FROM vuelos GROUP BY 1, 2, 3, 4, 5
),
measures AS (
    SELECT OriginAirportID AS Codigo_Aeropuerto, count(*) AS Cantidad_Vuelos_Diarios,
           (avg(DepDelayMinutes) + avg(ArrDelayMinutes)) / 2 AS Promedio_Retrasos,
           avg(Cancelled) AS Promedio_Cancelaciones
    FROM vuelos GROUP BY 1
)
FROM members JOIN measures USING (Codigo_Aeropuerto)
