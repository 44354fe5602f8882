WITH earlier AS (
    SELECT * EXCLUDE (src_order, day, is_clean) REPLACE (day AS FlightDate) FROM ${latest_raw_records} WHERE is_clean
),
later AS (SELECT * EXCLUDE (DuracionVuelo, RetrasoImportante, message_id) FROM ${upsert_flight_corrections})
SELECT Reporting_Airline AS airline, date_trunc('month', FlightDate)::DATE AS month_start,
       count(*) FILTER (earlier.Origin IS NULL) AS inserted,
       count(*) FILTER (earlier.Origin IS NOT NULL AND later.Origin IS NOT NULL AND earlier IS DISTINCT FROM later)
           AS updated,
       count(*) FILTER (later.Origin IS NULL) AS deleted,
       count(earlier.Origin) AS flights_before, count(later.Origin) AS flights_after,
       avg(earlier.ArrDelayMinutes) AS mean_arr_delay_before, avg(later.ArrDelayMinutes) AS mean_arr_delay_after
FROM earlier FULL JOIN later USING (FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID)
GROUP BY 1, 2
HAVING inserted + updated + deleted > 0
