WITH exports AS (
    SELECT exported_at, row_number() OVER in_turn AS export_no, lead(exported_at) OVER in_turn AS next_export
    FROM customer_demographics
    GROUP BY exported_at
    WINDOW in_turn AS (ORDER BY exported_at)
), records AS (
    SELECT * FROM customer_demographics JOIN exports USING (exported_at)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, exported_at ORDER BY record_no DESC) = 1
), runs AS (
    SELECT *,
           export_no - row_number() OVER (PARTITION BY customer_id, city, occupation, email ORDER BY export_no) AS run
    FROM records
)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY min(exported_at)) AS INTEGER) AS version_no,
       city, occupation, email, min(exported_at) AS valid_from, last(next_export ORDER BY export_no) AS valid_to,
       valid_to IS NULL AS is_current
FROM runs
GROUP BY customer_id, city, occupation, email, run
