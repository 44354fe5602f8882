WITH clocks AS ${valid_clocks}
SELECT DestAirportID AS dest_airport_id, Div1AirportID AS diversion_airport_id, count(*) AS diversions,
       count(*) / sum(count(*)) OVER (PARTITION BY DestAirportID) AS share,
       count(actual.minutes - due.minutes) AS timed_diversions,
       avg((actual.minutes - due.minutes + 2160) % 1440 - 720) AS mean_minutes_late
FROM flights_raw
LEFT JOIN clocks AS actual ON actual.clock = ArrTime
LEFT JOIN clocks AS due ON due.clock = CRSArrTime
WHERE Diverted = 1
GROUP BY 1, 2
