-- The good records that meet every cleaning rule whose column their file has.
SELECT * EXCLUDE (header) REPLACE (
           CASE WHEN regexp_full_match(FlightDate, '\d{4}-\d\d-\d\d') AND FlightDate >= '0001'
                THEN try_cast(FlightDate AS DATE) END AS FlightDate
       ),
       ArrTime - DepTime AS DuracionVuelo, (DepDelayMinutes > 15)::INT AS RetrasoImportante
FROM ${good_records} AS record
WHERE (record.FlightDate IS NOT NULL OR 'FlightDate' NOT IN header)
  AND (DepTime IS NOT NULL OR 'DepTime' NOT IN header)
  AND (ArrTime IS NOT NULL OR 'ArrTime' NOT IN header)
  AND (Origin IS NOT NULL OR 'Origin' NOT IN header)
  AND (Dest IS NOT NULL OR 'Dest' NOT IN header)
  AND (Reporting_Airline IS NOT NULL OR 'Reporting_Airline' NOT IN header)
  AND (DepDelayMinutes >= 0 OR 'DepDelayMinutes' NOT IN header)
  AND (ArrDelayMinutes >= 0 OR 'ArrDelayMinutes' NOT IN header)
  AND (TaxiOut >= 0 OR 'TaxiOut' NOT IN header)
  AND (TaxiIn >= 0 OR 'TaxiIn' NOT IN header)
  AND (CRSElapsedTime >= 0 OR 'CRSElapsedTime' NOT IN header)
  AND (ActualElapsedTime >= 0 OR 'ActualElapsedTime' NOT IN header)
