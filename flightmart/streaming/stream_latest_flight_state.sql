SELECT day AS FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID, message_id, sent_at,
       DestAirportID, DepDelayMinutes, ArrDelayMinutes,
       CASE WHEN Cancelled = 1 THEN 'cancelled' WHEN Diverted = 1 THEN 'diverted'
            WHEN ArrTime IS NOT NULL THEN 'arrived' WHEN DepTime IS NOT NULL THEN 'departed'
            ELSE 'unknown' END AS status
FROM ${latest_messages}
