WITH records AS MATERIALIZED (
    SELECT * EXCLUDE (src_order, day, is_clean) REPLACE (day AS FlightDate),
           dense_rank() OVER (ORDER BY day, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID) AS flight,
           row_number() OVER (
               PARTITION BY day, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID
               ORDER BY sent_at NULLS FIRST, message_id
           ) AS place
    FROM (FROM ${latest_raw_records} UNION ALL BY NAME FROM ${judged_feed})
    WHERE day IS NOT NULL AND Reporting_Airline IS NOT NULL
), cells AS (
    SELECT flight, place, name, if(value = '-0.0', '0.0', value) AS value
    FROM (SELECT flight, place, COLUMNS(* EXCLUDE (flight, place, message_id, sent_at))::VARCHAR FROM records)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (flight, place))))
), changes AS (
    SELECT later.flight, later.place, string_agg(later.name, ',' ORDER BY later.name) AS changed_columns
    FROM cells AS later
    JOIN cells AS earlier ON (earlier.flight, earlier.place + 1, earlier.name) = (later.flight, later.place, later.name)
    WHERE earlier.value IS DISTINCT FROM later.value
    GROUP BY 1, 2
)
SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID,
       (row_number() OVER history)::INT AS version_no, message_id, sent_at AS known_from,
       lead(sent_at) OVER history AS known_to, changed_columns
FROM records LEFT JOIN changes USING (flight, place)
WHERE place = 1 OR changed_columns IS NOT NULL
WINDOW history AS (PARTITION BY flight ORDER BY place)
