WITH shifts AS (
    SELECT OriginAirportID, DestAirportID, zone_shift_minutes AS shift, count(*) AS agreeing
    FROM ${flight_local_times} JOIN flights_raw USING (src_order)
    WHERE shift IS NOT NULL
    GROUP BY ALL
)
SELECT OriginAirportID, DestAirportID, first(shift ORDER BY agreeing DESC, shift) AS zone_shift_minutes,
       sum(agreeing)::BIGINT AS flights, flights - max(agreeing) AS disagreeing_flights
FROM shifts
GROUP BY 1, 2
