WITH departures AS (
    SELECT OriginAirportID AS airport_id, FlightDate + to_minutes(minutes) AS moment,
           src_order, TaxiOut, DepDelayMinutes
    FROM ${dated_flights} JOIN ${valid_clocks} ON clock = CRSDepTime
),
crowded AS (
    SELECT own.*, count(other.src_order) AS nearby_departures
    FROM departures AS own
    LEFT JOIN departures AS other
        ON other.airport_id = own.airport_id AND other.src_order != own.src_order
        AND other.moment BETWEEN own.moment - INTERVAL 15 MINUTES AND own.moment + INTERVAL 15 MINUTES
    GROUP BY ALL
)
SELECT airport_id, nearby_departures, count(*) AS flights, avg(TaxiOut) AS mean_taxi_out,
       avg(DepDelayMinutes) AS mean_dep_delay
FROM crowded
GROUP BY 1, 2
