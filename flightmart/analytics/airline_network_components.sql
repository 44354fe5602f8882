WITH RECURSIVE routes AS (
    SELECT Reporting_Airline AS airline, date_trunc('month', FlightDate)::DATE AS month_start,
           OriginAirportID AS src, DestAirportID AS dst
    FROM ${dated_flights}
),
links AS (FROM (FROM routes UNION SELECT airline, month_start, dst, src FROM routes)),
reached AS (
    SELECT airline, month_start, src AS airport_id, src FROM links
    UNION
    SELECT airline, month_start, airport_id, dst FROM reached JOIN links USING (airline, month_start, src)
)
SELECT airline, month_start, airport_id, min(src) AS component_id, count(*) AS component_airports
FROM reached
GROUP BY 1, 2, 3
