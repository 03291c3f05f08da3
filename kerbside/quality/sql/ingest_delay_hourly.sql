WITH delays AS (
    SELECT date_trunc('hour', message_ts) AS sent_hour, created_at_ts,
        (epoch_us(message_ts) - epoch_us(created_at_ts)) / 1e6 AS delay
    FROM decoded
)
SELECT sent_hour, count(*) AS messages, count(delay) AS timed_messages,
    list(delay ORDER BY delay)[(count(delay) + 1) // 2] AS median_delay_seconds,
    list(delay ORDER BY delay)[(99 * count(delay) + 99) // 100] AS p99_delay_seconds,
    max(delay) AS max_delay_seconds,
    count(*) FILTER (created_at_ts < sent_hour) AS earlier_hour_messages
FROM delays
GROUP BY sent_hour
