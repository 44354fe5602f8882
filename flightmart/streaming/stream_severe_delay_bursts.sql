WITH severe AS (
    SELECT DISTINCT OriginAirportID AS airport_id, message_id, sent_at, DepDelayMinutes
    FROM ${judged_feed} WHERE DepDelayMinutes > 60
),
gaps AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY airport_id ORDER BY sent_at) AS gap
    FROM severe
)
SELECT airport_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS messages,
       max(DepDelayMinutes) AS max_delay
FROM (SELECT *, count(*) FILTER (gap > 3600000000) OVER (PARTITION BY airport_id ORDER BY sent_at) AS burst FROM gaps)
GROUP BY airport_id, burst
