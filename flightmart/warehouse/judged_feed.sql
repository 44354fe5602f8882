WITH source AS (FROM flight_feed)
FROM ${judged_source}
