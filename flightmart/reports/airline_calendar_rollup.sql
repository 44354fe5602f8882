SELECT CASE WHEN airline IS NULL THEN 'total' WHEN flight_year IS NULL THEN 'airline'
            WHEN flight_quarter IS NULL THEN 'year' WHEN flight_month IS NULL THEN 'quarter' ELSE 'month' END AS level,
       airline, flight_year, flight_quarter, flight_month, count(*) AS flights,
       count(*) FILTER (DepDelayMinutes > 15) AS major_delays, count(*) FILTER (DepDelayMinutes > 60) AS severe_delays,
       count(DISTINCT (OriginAirportID, DestAirportID)) AS routes,
       avg(DepDelayMinutes) AS mean_dep_delay, avg(ArrDelayMinutes) AS mean_arr_delay
FROM (
    SELECT *, Reporting_Airline AS airline, year(FlightDate)::INT AS flight_year,
           quarter(FlightDate)::INT AS flight_quarter, month(FlightDate)::INT AS flight_month
    FROM ${dated_flights}
)
GROUP BY ROLLUP (airline, flight_year, flight_quarter, flight_month)
HAVING count(*) > 0
