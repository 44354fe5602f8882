WITH flown AS (
    SELECT DISTINCT Reporting_Airline AS airline, date_trunc('quarter', FlightDate)::DATE AS quarter_start,
           OriginAirportID, DestAirportID, true AS present
    FROM ${dated_flights}
),
earlier AS (SELECT * REPLACE ((quarter_start + INTERVAL 3 MONTHS)::DATE AS quarter_start) FROM flown)
SELECT airline, quarter_start, count(*) FILTER (flown.present AND earlier.present) AS kept,
       count(*) FILTER (earlier.present IS NULL) AS opened, count(*) FILTER (flown.present IS NULL) AS closed
FROM flown FULL JOIN earlier USING (airline, quarter_start, OriginAirportID, DestAirportID)
WHERE quarter_start > (SELECT min(quarter_start) FROM flown) AND quarter_start <= (SELECT max(quarter_start) FROM flown)
GROUP BY 1, 2
