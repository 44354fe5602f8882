WITH verdicts AS (
    SELECT src_order, unnest([
        {'rule': 1, 'name': 'FlightDate', 'missing': FlightDate IS NULL, 'negative': false},
        (2, 'DepTime', DepTime IS NULL, false),
        (3, 'ArrTime', ArrTime IS NULL, false),
        (4, 'Origin', Origin IS NULL, false),
        (5, 'Dest', Dest IS NULL, false),
        (6, 'Reporting_Airline', Reporting_Airline IS NULL, false),
        (7, 'DepDelayMinutes', DepDelayMinutes IS NULL, DepDelayMinutes < 0),
        (8, 'ArrDelayMinutes', ArrDelayMinutes IS NULL, ArrDelayMinutes < 0),
        (9, 'TaxiOut', TaxiOut IS NULL, TaxiOut < 0),
        (10, 'TaxiIn', TaxiIn IS NULL, TaxiIn < 0),
        (11, 'CRSElapsedTime', CRSElapsedTime IS NULL, CRSElapsedTime < 0),
        (12, 'ActualElapsedTime', ActualElapsedTime IS NULL, ActualElapsedTime < 0)
    ], recursive := true)
    FROM ${judged_raw}
)
SELECT src_order, arg_min(name, rule) AS failed_column, if(arg_min(missing, rule), 'missing', 'negative') AS reason,
       count(*)::INT AS failed_rules
FROM verdicts
WHERE missing OR negative
GROUP BY 1
