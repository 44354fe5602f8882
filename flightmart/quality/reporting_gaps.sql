WITH records AS (SELECT OriginAirportID AS airport_id, day FROM ${judged_raw} WHERE day IS NOT NULL),
airports AS (SELECT airport_id, count(*) AS flights, max(day) - min(day) + 1 AS span FROM records GROUP BY 1),
days AS (SELECT airport_id, day FROM records UNION SELECT airport_id, (SELECT max(day) + 1 FROM records) FROM airports)
SELECT airports.airport_id, earlier.day + 1 AS first_day, later.day - 1 AS last_day,
       (later.day - earlier.day - 1)::INT AS silent_days, silent_days * flights / span AS expected_flights
FROM days AS earlier
ASOF JOIN days AS later ON later.airport_id = earlier.airport_id AND earlier.day < later.day
JOIN airports ON airports.airport_id = earlier.airport_id
WHERE expected_flights >= 5
