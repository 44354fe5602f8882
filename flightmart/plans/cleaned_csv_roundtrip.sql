SELECT * EXCLUDE (missing) REPLACE (
    if(Reporting_Airline IN missing, NULL, Reporting_Airline) AS Reporting_Airline,
    if(Tail_Number IN missing, NULL, Tail_Number) AS Tail_Number,
    if(Origin IN missing, NULL, Origin) AS Origin,
    if(OriginCityName IN missing, NULL, OriginCityName) AS OriginCityName,
    if(OriginState IN missing, NULL, OriginState) AS OriginState,
    if(Dest IN missing, NULL, Dest) AS Dest,
    if(CancellationCode IN missing, NULL, CancellationCode) AS CancellationCode
)
FROM (SELECT *, ['', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None'] AS missing FROM ${clean_flights})
