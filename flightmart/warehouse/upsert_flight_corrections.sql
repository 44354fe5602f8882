WITH sent AS ${latest_messages},
latest AS (
    FROM ${latest_raw_records}
    ANTI JOIN sent USING (day, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID)
    UNION ALL BY NAME
    FROM sent
)
SELECT * EXCLUDE (src_order, message_id, sent_at, day, is_clean) REPLACE (day AS FlightDate),
       ArrTime - DepTime AS DuracionVuelo, (DepDelayMinutes > 15)::INT AS RetrasoImportante, message_id
FROM latest
WHERE is_clean
