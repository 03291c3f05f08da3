WITH committed AS (
    SELECT partition_id, max(last_offset) AS committed_offset FROM offset_commits GROUP BY ALL
), gaps AS (
    SELECT *, (message_offset <= committed_offset) IS NOT TRUE AS unread,
        message_offset - 1
            - lag(message_offset) OVER (PARTITION BY partition_id ORDER BY message_offset) AS gap
    FROM messages LEFT JOIN committed USING (partition_id)
)
SELECT partition_id, count(*) AS messages,
    min(message_offset) AS first_offset, max(message_offset) AS last_offset,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets, coalesce(max(gap), 0) AS largest_gap,
    committed_offset, count(*) FILTER (unread) AS unread_messages,
    min(message_ts) FILTER (unread) AS oldest_unread_ts
FROM gaps
GROUP BY ALL
