WITH RECURSIVE links AS (
    SELECT DISTINCT Reporting_Airline AS airline, OriginAirportID AS src, DestAirportID AS dst
    FROM ${clean_flights} WHERE src != dst
),
reached (airline, from_airport_id, to_airport_id, legs) USING KEY (airline, from_airport_id, to_airport_id) AS (
    SELECT airline, src, dst, 1 FROM links
    UNION ALL
    SELECT DISTINCT links.airline, newest.from_airport_id, dst, newest.legs + 1
    FROM reached AS newest
    JOIN links ON links.airline = newest.airline AND src = newest.to_airport_id AND dst != newest.from_airport_id
    ANTI JOIN recurring.reached AS known
        ON known.airline = links.airline AND known.from_airport_id = newest.from_airport_id
        AND known.to_airport_id = dst
)
FROM reached
