WITH vuelos AS ${clean_flights},
reported AS (SELECT * REPLACE (day AS FlightDate) FROM ${latest_messages} WHERE is_clean),
numbered AS (
    SELECT *, (SELECT count(*) FROM vuelos) + row_number() OVER (ORDER BY sent_at, message_id) AS ID_Vuelo
    FROM reported
    ANTI JOIN vuelos USING (FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID)
)
FROM ${flight_fact_rows}
