WITH legs AS ${aircraft_legs}, clocks AS ${valid_clocks}
SELECT own.src_order, inbound.src_order AS inbound_src_order, own.Tail_Number, own.OriginAirportID AS airport_id,
       inbound.ArrDelayMinutes AS inbound_delay, own.DepDelayMinutes AS outbound_delay,
       (departure.minutes - arrival.minutes + 1440) % 1440 AS ground_minutes
FROM legs AS own
JOIN legs AS inbound USING (Tail_Number, FlightDate)
LEFT JOIN clocks AS arrival ON arrival.clock = inbound.ArrTime
LEFT JOIN clocks AS departure ON departure.clock = own.DepTime
WHERE inbound.leg = own.leg - 1 AND inbound.DestAirportID = own.OriginAirportID
