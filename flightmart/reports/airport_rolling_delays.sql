SELECT DISTINCT OriginAirportID AS airport_id, FlightDate AS flight_day,
       count(*) OVER (PARTITION BY OriginAirportID, FlightDate) AS flights,
       count(*) OVER one_week AS flights_7d, count(*) OVER four_weeks AS flights_28d,
       avg(DepDelayMinutes) OVER one_week AS mean_delay_7d, avg(DepDelayMinutes) OVER four_weeks AS mean_delay_28d
FROM ${dated_flights}
WINDOW one_week AS (PARTITION BY OriginAirportID ORDER BY FlightDate RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY OriginAirportID ORDER BY FlightDate RANGE INTERVAL 27 DAYS PRECEDING)
