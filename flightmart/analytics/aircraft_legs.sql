-- Each aircraft's legs of a day, numbered in order of scheduled departure.
SELECT *, row_number() OVER (PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime) AS leg
FROM (
    FROM ${judged_raw}
    WHERE is_clean AND Tail_Number IS NOT NULL
    QUALIFY src_order = max(src_order) OVER (PARTITION BY Tail_Number, FlightDate, CRSDepTime)
)
