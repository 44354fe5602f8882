WITH flights AS ${dated_flights},
paired AS (
    SELECT Reporting_Airline AS airline, DepDelayMinutes AS delay,
           (SELECT avg(other.DepDelayMinutes)
            FROM flights AS other
            WHERE other.OriginAirportID = own.OriginAirportID AND other.FlightDate = own.FlightDate
              AND other.Reporting_Airline != own.Reporting_Airline) AS peers
    FROM flights AS own
)
SELECT airline, count(*) AS flights, count(peers) AS compared, avg(delay) FILTER (peers IS NOT NULL) AS mean_delay,
       avg(peers) AS peer_delay, avg(delay - peers) AS excess_delay
FROM paired
GROUP BY 1
