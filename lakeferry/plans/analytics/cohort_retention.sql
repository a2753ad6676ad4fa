WITH bought AS (
    SELECT customerid, date_trunc('month', invoicedate)::DATE AS sale_month,
           min(sale_month) OVER (PARTITION BY customerid) AS cohort_month
    FROM retail_transactions
    WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL AND quantity > 0
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customerid) AS cohort_size FROM bought GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, sale_month) AS INTEGER) AS months_since,
       count(DISTINCT customerid) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM bought JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, sale_month, cohort_size
