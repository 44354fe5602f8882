WITH disrupted AS (
    SELECT OriginAirportID AS airport_id, FlightDate AS day, count(*) AS flights,
           count(*) FILTER (DepDelayMinutes > 60) AS severe, sum(DepDelayMinutes) AS delay, sum(WeatherDelay) AS weather
    FROM ${dated_flights}
    GROUP BY 1, 2
    HAVING avg(DepDelayMinutes) > 15
),
starts AS (
    SELECT airport_id, day AS first_day FROM disrupted EXCEPT SELECT airport_id, day + 1 FROM disrupted
)
SELECT disrupted.airport_id, first_day, max(day) AS last_day, count(*)::INT AS spell_days,
       sum(flights)::BIGINT AS flights, sum(severe)::BIGINT AS severe_delays, sum(delay) AS delay_minutes,
       coalesce(sum(weather), 0) AS weather_minutes
FROM disrupted ASOF JOIN starts ON disrupted.airport_id = starts.airport_id AND day >= first_day
GROUP BY 1, 2
HAVING count(*) >= 2
