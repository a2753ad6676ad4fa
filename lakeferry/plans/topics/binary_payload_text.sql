WITH decoded AS (
    SELECT *, try(decode(msg_key)) AS plain_key, try(decode(msg_value)) AS plain_value FROM topic_messages
)
SELECT topic, partition_id, msg_offset,
       coalesce(plain_key, lower(hex(msg_key))) AS key_text,
       CASE WHEN plain_key IS NOT NULL THEN 'text' WHEN msg_key IS NOT NULL THEN 'hex' END AS key_form,
       coalesce(plain_value, lower(hex(msg_value))) AS value_text,
       CASE WHEN plain_value IS NOT NULL THEN 'text' WHEN msg_value IS NOT NULL THEN 'hex' END AS value_form
FROM decoded
