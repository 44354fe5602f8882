WITH RECURSIVE legs AS ${aircraft_legs},
inherits AS (
    SELECT own.src_order AS heir, inbound.src_order AS parent, own.LateAircraftDelay AS minutes
    FROM legs AS own JOIN legs AS inbound USING (Tail_Number, FlightDate)
    WHERE inbound.leg = own.leg - 1 AND inbound.DestAirportID = own.OriginAirportID
      AND own.LateAircraftDelay > 0 AND inbound.ArrDelayMinutes > 0
),
chains AS (
    SELECT parent AS root, heir, minutes FROM inherits WHERE parent NOT IN (SELECT heir FROM inherits)
    UNION ALL
    SELECT root, inherits.heir, inherits.minutes FROM chains JOIN inherits ON inherits.parent = chains.heir
)
SELECT root AS root_src_order, Tail_Number, OriginAirportID AS root_airport_id, ArrDelayMinutes AS root_delay,
       count(*) AS affected_legs, sum(minutes) AS knock_on_minutes
FROM chains JOIN legs ON src_order = root
GROUP BY ALL
