-- Each flight's last raw record, clean or not.
FROM ${judged_raw}
WHERE day IS NOT NULL AND Reporting_Airline IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY day, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID ORDER BY src_order DESC
) = 1
