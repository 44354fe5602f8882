SELECT DISTINCT FlightDate AS ID_Tiempo, year(FlightDate)::INT AS "Año", month(FlightDate)::INT AS Mes,
       day(FlightDate)::INT AS "Día", isodow(FlightDate)::INT AS "DíaDeLaSemana",
       quarter(FlightDate)::INT AS Trimestre,
       CASE WHEN Mes IN (12, 1, 2) THEN 'Invierno' WHEN Mes BETWEEN 3 AND 5 THEN 'Primavera'
            WHEN Mes BETWEEN 6 AND 8 THEN 'Verano' ELSE 'Otoño' END AS "Estación"
FROM ${clean_flights}
