WITH starts AS (
    SELECT topic, partition_id, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS start_offset
    FROM consumer_commits
    WHERE group_id = 's3_ingestion_group'
    GROUP BY ALL
), messages AS (
    SELECT *, coalesce(msg_offset >= start_offset, true) AS unread, try(decode(msg_value)) AS line
    FROM topic_messages LEFT JOIN starts USING (topic, partition_id)
)
SELECT topic, partition_id, start_offset, count(*) FILTER (unread) AS consumed,
       count(*) FILTER (unread AND regexp_full_match(line, '[^\r\n]+')) AS landed,
       coalesce(max(msg_offset) FILTER (unread) + 1, start_offset) AS new_offset
FROM messages
GROUP BY topic, partition_id, start_offset
