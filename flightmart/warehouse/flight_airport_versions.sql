WITH history AS ${airport_attribute_history}
SELECT src_order, FlightDate, OriginAirportID, departure.version_no AS origin_version,
       DestAirportID, arrival.version_no AS dest_version
FROM ${clean_flights}
LEFT JOIN history AS departure
    ON departure.airport_id = OriginAirportID
    AND FlightDate >= departure.valid_from AND FlightDate < coalesce(departure.valid_to, DATE 'infinity')
LEFT JOIN history AS arrival
    ON arrival.airport_id = DestAirportID
    AND FlightDate >= arrival.valid_from AND FlightDate < coalesce(arrival.valid_to, DATE 'infinity')
