SELECT * EXCLUDE (src_order, day, is_clean) REPLACE (day AS FlightDate),
       ArrTime - DepTime AS DuracionVuelo,
       (DepDelayMinutes > 15)::INT AS RetrasoImportante,
       src_order
FROM ${judged_raw}
WHERE is_clean
