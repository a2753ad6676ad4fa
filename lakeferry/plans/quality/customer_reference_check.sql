WITH known AS (
    SELECT DISTINCT customer_id FROM customer_demographics WHERE customer_id IS NOT NULL
)
SELECT customerid, count(*) AS line_count, min(invoicedate) AS first_seen, max(invoicedate) AS last_seen,
       nullif(customer_id, '') AS repaired_id
FROM retail_transactions
LEFT JOIN known ON customer_id = regexp_replace(trim(customerid, ' '), '\.0$', '')
WHERE customerid IS NOT NULL AND customerid NOT IN (SELECT customer_id FROM known)
GROUP BY customerid, customer_id
