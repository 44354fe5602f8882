SELECT DISTINCT * EXCLUDE (day, is_clean) REPLACE (day AS FlightDate),
       ArrTime - DepTime AS DuracionVuelo, (DepDelayMinutes > 15)::INT AS RetrasoImportante
FROM ${judged_feed}
WHERE is_clean
