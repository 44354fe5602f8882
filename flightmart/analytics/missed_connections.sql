WITH clocks AS ${valid_clocks},
legs AS (
    SELECT *, (FlightDate - DATE '1970-01-01') * 1440 AS midnight, midnight + departure.minutes AS leaves,
           midnight + arrival.minutes + if(CRSArrTime < CRSDepTime, 1440, 0) AS lands
    FROM ${dated_flights}
    JOIN clocks AS departure ON departure.clock = CRSDepTime
    JOIN clocks AS arrival ON arrival.clock = CRSArrTime
)
SELECT outbound.OriginAirportID AS airport_id, outbound.Reporting_Airline AS airline, count(*) AS connections,
       count(*) FILTER (outbound.leaves - inbound.lands + outbound.DepDelayMinutes - inbound.ArrDelayMinutes < 30)
           AS missed
FROM legs AS inbound
JOIN legs AS outbound
    ON outbound.Reporting_Airline = inbound.Reporting_Airline AND outbound.OriginAirportID = inbound.DestAirportID
    AND outbound.leaves BETWEEN inbound.lands + 45 AND inbound.lands + 180
GROUP BY 1, 2
