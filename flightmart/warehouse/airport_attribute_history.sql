WITH daily AS (
    SELECT OriginAirportID AS airport_id, FlightDate AS valid_from, Origin, OriginCityName, OriginState, OriginWac
    FROM ${dated_flights}
    GROUP BY 1, 2, 3, 4, 5, 6
    QUALIFY row_number() OVER (PARTITION BY airport_id, valid_from ORDER BY count(*) DESC, max(src_order) DESC) = 1
),
changes AS (
    FROM daily
    QUALIFY (Origin, OriginCityName, OriginState, OriginWac) IS DISTINCT FROM
            lag((Origin, OriginCityName, OriginState, OriginWac)) OVER (PARTITION BY airport_id ORDER BY valid_from)
)
SELECT airport_id, (row_number() OVER by_day)::INT AS version_no, Origin, OriginCityName, OriginState, OriginWac,
       valid_from, lead(valid_from) OVER by_day AS valid_to
FROM changes
WINDOW by_day AS (PARTITION BY airport_id ORDER BY valid_from)
