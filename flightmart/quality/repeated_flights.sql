SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID, count(*) AS records,
       count(DISTINCT content) AS versions, min(src_order) AS first_src_order, max(src_order) AS last_src_order
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (src_order))) AS content FROM ${judged_raw})
WHERE FlightDate IS NOT NULL AND Reporting_Airline IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
