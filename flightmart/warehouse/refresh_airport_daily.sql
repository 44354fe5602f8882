WITH counted AS ${upsert_flight_corrections}
SELECT *, EXISTS (
    FROM ${judged_feed} WHERE OriginAirportID = ID_Aeropuerto AND day = ID_Tiempo AND Reporting_Airline IS NOT NULL
) AS refreshed
FROM ${airport_day_measures}
