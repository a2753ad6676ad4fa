WITH exports AS (
    SELECT exported_at, lead(exported_at) OVER (ORDER BY exported_at) AS next_export
    FROM customer_demographics
    GROUP BY exported_at
), records AS (
    SELECT * FROM customer_demographics JOIN exports USING (exported_at)
    WHERE customer_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY customer_id, exported_at)
), compared AS (
    SELECT coalesce(now.exported_at, was.next_export) AS exported_at,
           coalesce(now.customer_id, was.customer_id) AS customer_id,
           CASE WHEN was.customer_id IS NULL THEN 'insert' WHEN now.customer_id IS NULL THEN 'delete' ELSE 'update' END
               AS change_type,
           concat_ws(',',
               if(now.name IS DISTINCT FROM was.name, 'name', NULL),
               if(now.age IS DISTINCT FROM was.age, 'age', NULL),
               if(now.city IS DISTINCT FROM was.city, 'city', NULL),
               if(now.occupation IS DISTINCT FROM was.occupation, 'occupation', NULL),
               if(now.email IS DISTINCT FROM was.email, 'email', NULL),
               if(now.contact_number IS DISTINCT FROM was.contact_number, 'contact_number', NULL)) AS differing
    FROM records AS now
    FULL JOIN records AS was ON now.customer_id = was.customer_id AND now.exported_at = was.next_export
)
SELECT exported_at, customer_id, change_type, if(change_type = 'update', differing, '') AS changed_fields
FROM compared
WHERE exported_at IS NOT NULL AND (change_type <> 'update' OR differing <> '')
