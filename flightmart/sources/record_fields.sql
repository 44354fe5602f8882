-- One row per record and header position, with the field's value and what is wrong with it, if anything.
WITH lines AS MATERIALIZED ${split_lines},
header AS (
    SELECT file_id, len(fields) AS width, position::INT AS position, name,
           CASE WHEN position = list_position(fields, name) THEN name END AS bound_name
    FROM lines, unnest(fields) WITH ORDINALITY AS names (name, position)
    WHERE line_number = 1
),
typed_header AS (
    SELECT *,
           CASE WHEN bound_name IN ('Quarter', 'Month', 'DayofMonth', 'DayOfWeek', 'Cancelled', 'Diverted') THEN 2 ^ 7
                WHEN bound_name IN ('Year', 'CRSDepTime', 'CRSArrTime') THEN 2 ^ 15
                WHEN bound_name IN ('DOT_ID_Reporting_Airline', 'Flight_Number_Reporting_Airline', 'OriginAirportID',
                                    'OriginWac', 'DestAirportID', 'Div1AirportID') THEN 2 ^ 31 END AS integer_limit,
           bound_name IN ('DepTime', 'DepDelayMinutes', 'TaxiOut', 'TaxiIn', 'ArrTime', 'ArrDelayMinutes',
                          'CRSElapsedTime', 'ActualElapsedTime', 'Distance', 'CarrierDelay', 'WeatherDelay',
                          'NASDelay', 'SecurityDelay', 'LateAircraftDelay') AS is_double,
           integer_limit IS NOT NULL
               AND bound_name NOT IN ('DOT_ID_Reporting_Airline', 'OriginWac', 'CRSArrTime', 'Div1AirportID')
               AS must_be_filled
    FROM header
)
SELECT file_id, line_id, line_number, CASE WHEN position = 1 THEN record_text END AS record_text,
       position, name, bound_name,
       CASE WHEN fields[position] NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
            THEN fields[position] END AS value,
       CASE WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN coalesce(try_cast(value AS DOUBLE), 'Infinity') END AS number,
       CASE WHEN NOT well_quoted OR len(fields) != width THEN 1
            WHEN value IS NULL THEN CASE WHEN must_be_filled THEN 3 END
            WHEN is_double AND isfinite(number) IS NOT TRUE THEN 2
            WHEN integer_limit IS NOT NULL
                 AND (number = floor(number) AND number >= -integer_limit AND number < integer_limit
                      AND trim(regexp_replace(value, '[eE].*|\D', '', 'g'), '0')
                          = trim(try_cast(abs(number) AS BIGINT)::VARCHAR, '0')) IS NOT TRUE
                 THEN 2 END AS fault
FROM lines JOIN typed_header USING (file_id)
WHERE line_number > 1
