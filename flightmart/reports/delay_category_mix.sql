SELECT OriginAirportID AS airport_id, isodow(FlightDate)::INT AS weekday, count(*) AS flights,
       count(*) FILTER (total = 0) AS no_delay, count(*) FILTER (total != 0 AND total <= 15) AS light,
       count(*) FILTER (total > 15 AND total <= 60) AS moderate, count(*) FILTER (total > 60) AS severe,
       count(*) FILTER (total IS NULL) AS uncategorised
FROM (
    SELECT *, CASE WHEN LateAircraftDelay IS NOT NULL THEN
        DepDelayMinutes + ArrDelayMinutes + CarrierDelay + WeatherDelay + NASDelay + SecurityDelay END AS total
    FROM ${dated_flights}
)
GROUP BY 1, 2
