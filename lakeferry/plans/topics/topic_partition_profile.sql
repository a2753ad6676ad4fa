WITH in_turn AS (
    SELECT *, lag(broker_ts) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS previous_ts
    FROM topic_messages
)
SELECT topic, partition_id, count(*) AS messages,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
       count(*) - count(msg_key) AS null_keys, count(DISTINCT msg_key) AS distinct_keys,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS skipped_offsets,
       count(*) FILTER (broker_ts < previous_ts) AS backward_stamps,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS skew
FROM in_turn
GROUP BY topic, partition_id
