SELECT topic, partition_id, msg_offset, broker_ts
FROM topic_messages
WINDOW twins AS (PARTITION BY topic, partition_id, msg_key, msg_value ORDER BY msg_offset)
QUALIFY coalesce(broker_ts > lag(broker_ts) OVER twins + INTERVAL 14 DAY, true)
