WITH source AS (FROM flights_raw)
FROM ${judged_source}
