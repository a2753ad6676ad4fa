WITH positions AS (
    SELECT group_id, topic, partition_id, max(next_offset) AS highest,
           first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS committed_offset
    FROM consumer_commits
    GROUP BY ALL
)
SELECT group_id, topic, partition_id, committed_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (coalesce(msg_offset >= committed_offset, true)) AS pending,
       min(broker_ts) FILTER (coalesce(msg_offset >= committed_offset, true)) AS oldest_pending_ts,
       coalesce(highest > committed_offset, false) AS rewound
FROM topic_messages
JOIN (SELECT DISTINCT group_id, topic FROM consumer_commits) USING (topic)
LEFT JOIN positions USING (group_id, topic, partition_id)
GROUP BY group_id, topic, partition_id, committed_offset, highest
