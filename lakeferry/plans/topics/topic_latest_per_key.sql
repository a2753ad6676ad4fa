SELECT topic, partition_id, msg_offset, octet_length(msg_value) AS value_bytes, count(*) OVER same_key AS versions
FROM topic_messages
WHERE msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, partition_id, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL
