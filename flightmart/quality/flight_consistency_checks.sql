WITH vuelos AS (
    SELECT *, [CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay] AS causes FROM ${clean_flights}
)
SELECT src_order, 'bad_date' AS check_name FROM vuelos WHERE FlightDate IS NULL
UNION ALL
SELECT src_order, 'calendar_mismatch' FROM vuelos
WHERE "Year" != year(FlightDate) OR "Quarter" != quarter(FlightDate) OR "Month" != month(FlightDate)
   OR DayofMonth != day(FlightDate) OR DayOfWeek != isodow(FlightDate)
UNION ALL
SELECT DISTINCT src_order, 'bad_clock'
FROM (SELECT src_order, unnest([CRSDepTime, DepTime, CRSArrTime, ArrTime]) AS shown FROM vuelos)
WHERE shown NOT IN (SELECT clock FROM ${valid_clocks})
UNION ALL
SELECT src_order, 'partial_causes' FROM vuelos WHERE list_count(causes) BETWEEN 1 AND 4
UNION ALL
SELECT src_order, 'cause_sum' FROM vuelos
WHERE list_count(causes) = 5 AND ArrDelayMinutes >= 15 AND abs(list_sum(causes) - ArrDelayMinutes) > 0.5
UNION ALL
SELECT src_order, 'cancelled_but_flown' FROM vuelos WHERE Cancelled = 1
UNION ALL
SELECT src_order, 'diversion_unknown' FROM vuelos WHERE Diverted = 1 AND Div1AirportID IS NULL
UNION ALL
SELECT src_order, 'same_airport' FROM vuelos WHERE OriginAirportID = DestAirportID
