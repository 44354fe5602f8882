WITH counted AS (SELECT * REPLACE (day AS FlightDate) FROM ${latest_messages} WHERE is_clean)
FROM ${airport_day_measures}
