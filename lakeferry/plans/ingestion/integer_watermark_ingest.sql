WITH state AS (
    SELECT coalesce(max(CAST(content ->> 'last_watermark_value' AS BIGINT)), 0) AS mark
    FROM state_files
    WHERE file_name = 'events_load_state.json'
)
SELECT event_id, replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS ts, user_id, event_type, props,
       max(event_id) OVER () AS saved_watermark
FROM events
WHERE event_id > (SELECT mark FROM state)
