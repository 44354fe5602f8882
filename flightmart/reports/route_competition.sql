WITH carriers AS (
    SELECT OriginAirportID, DestAirportID, date_trunc('quarter', FlightDate)::DATE AS quarter_start,
           Reporting_Airline AS airline, count(*) AS own_flights
    FROM ${dated_flights}
    GROUP BY ALL
),
shares AS (
    SELECT *, own_flights / sum(own_flights) OVER (PARTITION BY OriginAirportID, DestAirportID, quarter_start) AS share
    FROM carriers
)
SELECT OriginAirportID, DestAirportID, quarter_start, sum(own_flights)::BIGINT AS flights, count(*) AS carriers,
       first(airline ORDER BY own_flights DESC, airline) AS leading_airline, max(share) AS leading_share,
       sum(share * share) AS concentration
FROM shares
GROUP BY 1, 2, 3
