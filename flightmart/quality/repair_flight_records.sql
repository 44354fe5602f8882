WITH standard AS (
    SELECT * REPLACE (
        translate(trim(Reporting_Airline, ' '), small, upper(small)) AS Reporting_Airline,
        translate(trim(Origin, ' '), small, upper(small)) AS Origin, translate(trim(Dest, ' '), small, upper(small)) AS Dest
    )
    FROM ${judged_raw}, (SELECT 'abcdefghijklmnopqrstuvwxyz' AS small)
), usual AS (
    SELECT kind, id, code
    FROM (SELECT 'airline' AS kind, DOT_ID_Reporting_Airline AS id, Reporting_Airline AS code FROM standard
          UNION ALL SELECT 'airport', OriginAirportID, Origin FROM standard
          UNION ALL SELECT 'airport', DestAirportID, Dest FROM standard)
    WHERE code != ''
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY count(*) DESC, code) = 1
), source AS (
    SELECT standard.* EXCLUDE (day, is_clean) REPLACE (
        coalesce(day::VARCHAR, if("Year" BETWEEN 1 AND 9999, try(make_date("Year", "Month", DayofMonth)), NULL)::VARCHAR,
                 FlightDate) AS FlightDate,
        coalesce(nullif(Reporting_Airline, ''), carrier.code, Reporting_Airline) AS Reporting_Airline,
        coalesce(nullif(Origin, ''), departure.code, Origin) AS Origin, coalesce(nullif(Dest, ''), arrival.code, Dest) AS Dest
    )
    FROM standard
    LEFT JOIN usual AS carrier ON carrier.kind = 'airline' AND carrier.id = DOT_ID_Reporting_Airline
    LEFT JOIN usual AS departure ON departure.kind = 'airport' AND departure.id = OriginAirportID
    LEFT JOIN usual AS arrival ON arrival.kind = 'airport' AND arrival.id = DestAirportID
)
SELECT src_order, new.FlightDate, new.Reporting_Airline, new.Origin, new.Dest,
       (new.FlightDate IS DISTINCT FROM old.FlightDate)::INT + (new.Reporting_Airline IS DISTINCT FROM old.Reporting_Airline)::INT
           + (new.Origin IS DISTINCT FROM old.Origin)::INT + (new.Dest IS DISTINCT FROM old.Dest)::INT AS repairs,
       old.is_clean AS was_clean, new.is_clean
FROM ${judged_source} AS new JOIN ${judged_raw} AS old USING (src_order)
