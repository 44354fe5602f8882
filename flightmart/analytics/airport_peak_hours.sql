WITH departures AS (
    SELECT OriginAirportID AS airport_id, FlightDate + to_minutes(minutes) AS moment
    FROM ${dated_flights} JOIN ${valid_clocks} ON clock = CRSDepTime
),
hours AS (
    SELECT own.airport_id, date_trunc('month', own.moment)::DATE AS month_start, own.moment AS peak_start,
           count(*) AS peak_departures
    FROM (SELECT DISTINCT * FROM departures) AS own
    JOIN departures AS other
        ON other.airport_id = own.airport_id AND other.moment BETWEEN own.moment AND own.moment + INTERVAL 59 MINUTES
    GROUP BY ALL
)
FROM hours
QUALIFY row_number() OVER (PARTITION BY airport_id, month_start ORDER BY peak_departures DESC, peak_start) = 1
