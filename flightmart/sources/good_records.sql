-- The readable records of the listed files, typed by header name, each with the names in its file's header.
WITH records AS (
    SELECT file_id, line_id, map_from_entries(list((name, value)) FILTER (bound_name IS NOT NULL)) AS text,
           map_from_entries(list((name, number)) FILTER (bound_name IS NOT NULL)) AS num
    FROM ${record_fields}
    GROUP BY 1, 2
    HAVING count(fault) = 0
)
SELECT file_id, line_id, map_keys(text) AS header,
       num['Year']::SMALLINT AS "Year", num['Quarter']::TINYINT AS "Quarter", num['Month']::TINYINT AS "Month",
       num['DayofMonth']::TINYINT AS DayofMonth, num['DayOfWeek']::TINYINT AS DayOfWeek,
       text['FlightDate'] AS FlightDate, text['Reporting_Airline'] AS Reporting_Airline,
       num['DOT_ID_Reporting_Airline']::INT AS DOT_ID_Reporting_Airline, text['Tail_Number'] AS Tail_Number,
       num['Flight_Number_Reporting_Airline']::INT AS Flight_Number_Reporting_Airline,
       num['OriginAirportID']::INT AS OriginAirportID, text['Origin'] AS Origin,
       text['OriginCityName'] AS OriginCityName, text['OriginState'] AS OriginState, num['OriginWac']::INT AS OriginWac,
       num['DestAirportID']::INT AS DestAirportID, text['Dest'] AS Dest, num['CRSDepTime']::SMALLINT AS CRSDepTime,
       num['DepTime'] AS DepTime, num['DepDelayMinutes'] AS DepDelayMinutes, num['TaxiOut'] AS TaxiOut,
       num['TaxiIn'] AS TaxiIn, num['CRSArrTime']::SMALLINT AS CRSArrTime, num['ArrTime'] AS ArrTime,
       num['ArrDelayMinutes'] AS ArrDelayMinutes, num['Cancelled']::TINYINT AS Cancelled,
       text['CancellationCode'] AS CancellationCode, num['Diverted']::TINYINT AS Diverted,
       num['CRSElapsedTime'] AS CRSElapsedTime, num['ActualElapsedTime'] AS ActualElapsedTime,
       num['Distance'] AS Distance, num['CarrierDelay'] AS CarrierDelay, num['WeatherDelay'] AS WeatherDelay,
       num['NASDelay'] AS NASDelay, num['SecurityDelay'] AS SecurityDelay,
       num['LateAircraftDelay'] AS LateAircraftDelay, num['Div1AirportID']::INT AS Div1AirportID
FROM records
