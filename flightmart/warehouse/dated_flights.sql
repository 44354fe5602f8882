FROM ${clean_flights} WHERE FlightDate IS NOT NULL
