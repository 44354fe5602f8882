SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, Reporting_Airline AS airline,
       count(*) AS deliveries, count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (is_clean) AS clean_messages,
       count(DISTINCT message_id) FILTER (day <= make_timestamp(epoch_us(sent_at))::DATE - 2) AS late_messages
FROM ${judged_feed}
GROUP BY 1, 2
