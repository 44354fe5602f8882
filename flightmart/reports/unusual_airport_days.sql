WITH days AS (
    SELECT OriginAirportID AS airport_id, FlightDate AS flight_day, count(*) AS flights,
           round(avg(DepDelayMinutes)::DECIMAL(28, 10), 2) AS delay
    FROM ${dated_flights}
    GROUP BY 1, 2
),
quartiles AS (
    SELECT airport_id, list_sort(list(delay))[(count(*) + 3) // 4] AS low,
           list_sort(list(delay))[(3 * count(*) + 3) // 4] AS high
    FROM days GROUP BY 1
)
SELECT airport_id, flight_day, flights, delay::DOUBLE AS mean_delay, low::DOUBLE AS lower_quartile,
       high::DOUBLE AS upper_quartile
FROM days JOIN quartiles USING (airport_id)
WHERE delay > high + 3 * (high - low)
