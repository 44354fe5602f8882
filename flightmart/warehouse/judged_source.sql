-- The rows of the enclosing statement's `source` with NaN as null, their real date as `day`, and `is_clean`.
SELECT *,
       CASE WHEN regexp_full_match(FlightDate, '\d{4}-\d\d-\d\d') AND FlightDate >= '0001'
            THEN try_cast(FlightDate AS DATE) END AS day,
       coalesce(FlightDate IS NOT NULL AND DepTime IS NOT NULL AND ArrTime IS NOT NULL
                AND Origin IS NOT NULL AND Dest IS NOT NULL AND Reporting_Airline IS NOT NULL
                AND DepDelayMinutes >= 0 AND ArrDelayMinutes >= 0 AND TaxiOut >= 0 AND TaxiIn >= 0
                AND CRSElapsedTime >= 0 AND ActualElapsedTime >= 0, false) AS is_clean
FROM (
    SELECT * REPLACE (
        if(isnan(DepTime), NULL, DepTime) AS DepTime,
        if(isnan(DepDelayMinutes), NULL, DepDelayMinutes) AS DepDelayMinutes,
        if(isnan(TaxiOut), NULL, TaxiOut) AS TaxiOut,
        if(isnan(TaxiIn), NULL, TaxiIn) AS TaxiIn,
        if(isnan(ArrTime), NULL, ArrTime) AS ArrTime,
        if(isnan(ArrDelayMinutes), NULL, ArrDelayMinutes) AS ArrDelayMinutes,
        if(isnan(CRSElapsedTime), NULL, CRSElapsedTime) AS CRSElapsedTime,
        if(isnan(ActualElapsedTime), NULL, ActualElapsedTime) AS ActualElapsedTime,
        if(isnan(Distance), NULL, Distance) AS Distance,
        if(isnan(CarrierDelay), NULL, CarrierDelay) AS CarrierDelay,
        if(isnan(WeatherDelay), NULL, WeatherDelay) AS WeatherDelay,
        if(isnan(NASDelay), NULL, NASDelay) AS NASDelay,
        if(isnan(SecurityDelay), NULL, SecurityDelay) AS SecurityDelay,
        if(isnan(LateAircraftDelay), NULL, LateAircraftDelay) AS LateAircraftDelay
    )
    FROM source
)
