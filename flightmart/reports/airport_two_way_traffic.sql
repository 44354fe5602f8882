WITH vuelos AS ${dated_flights},
leaving AS (
    SELECT OriginAirportID AS airport_id, FlightDate AS flight_day, count(*) AS departures,
           avg(DepDelayMinutes) AS mean_dep_delay, avg(TaxiOut) AS mean_taxi_out
    FROM vuelos GROUP BY 1, 2
),
landing AS (
    SELECT DestAirportID AS airport_id, FlightDate AS flight_day, count(*) AS arrivals,
           avg(ArrDelayMinutes) AS mean_arr_delay, avg(TaxiIn) AS mean_taxi_in
    FROM vuelos GROUP BY 1, 2
)
SELECT airport_id, flight_day, coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       mean_dep_delay, mean_taxi_out, mean_arr_delay, mean_taxi_in
FROM leaving FULL JOIN landing USING (airport_id, flight_day)
