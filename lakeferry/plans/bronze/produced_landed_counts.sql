WITH sides AS (
    SELECT topic, partition_id, NULL AS object_path FROM topic_messages
    UNION ALL
    SELECT CASE WHEN starts_with(object_path, 'bronze/shop/transactions/') THEN 'raw_transactions'
                WHEN starts_with(object_path, 'bronze/crm/customer_demographics/') THEN 'raw_customer_demographics' END,
           try_cast(regexp_extract(object_path, '/\d+-(\d+)-\d+-\d+-[^/]*\.jsonl$', 1) AS BIGINT), object_path
    FROM bronze_lines
)
SELECT topic, partition_id, count(*) - count(object_path) AS produced, count(object_path) AS landed,
       count(DISTINCT object_path) AS objects, produced - landed AS difference, landed >= produced AS drained
FROM sides
WHERE topic IS NOT NULL
GROUP BY topic, partition_id
