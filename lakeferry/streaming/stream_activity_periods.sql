WITH gaps AS (
    SELECT *, broker_ts >= lag(broker_ts) OVER (PARTITION BY topic, partition_id ORDER BY broker_ts)
                           + INTERVAL 180 SECOND AS opens
    FROM topic_messages
), periods AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY topic, partition_id ORDER BY broker_ts) AS period FROM gaps
)
SELECT topic, partition_id, min(broker_ts) AS started_at, max(broker_ts) AS ended_at, count(*) AS messages,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes
FROM periods
GROUP BY topic, partition_id, period
