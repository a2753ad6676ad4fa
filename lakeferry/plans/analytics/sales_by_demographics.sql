WITH customers AS (
    SELECT * FROM customer_demographics
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC, record_no DESC) = 1
)
SELECT CASE WHEN customerid IS NULL THEN 'guest' WHEN customer_id IS NULL THEN 'not_in_crm'
            WHEN age BETWEEN 1 AND 120 THEN concat(age // 10 * 10, '-', age // 10 * 10 + 9)
            ELSE 'unknown' END AS age_band,
       occupation, count(DISTINCT customerid) AS customers, count(DISTINCT invoiceno) AS invoices,
       count(*) AS line_count, sum(quantity::BIGINT * unitprice) AS revenue
FROM retail_transactions LEFT JOIN customers ON customerid = customer_id
WHERE quantity IS NOT NULL AND unitprice IS NOT NULL
GROUP BY ALL
