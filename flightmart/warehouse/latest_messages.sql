-- Each flight's last message, clean or not.
FROM ${judged_feed}
WHERE day IS NOT NULL AND Reporting_Airline IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY day, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID
    ORDER BY sent_at DESC, message_id DESC
) = 1
