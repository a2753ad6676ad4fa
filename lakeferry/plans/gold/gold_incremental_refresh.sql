SELECT invoicedate::DATE AS sale_date, country, count(*) AS line_count, count(DISTINCT customerid) AS customers,
       sum(quantity::BIGINT * unitprice) AS revenue,
       count(*) FILTER (loaded_at < TIMESTAMP '2024-12-01') AS lines_before,
       max(max(loaded_at)) OVER (PARTITION BY sale_date) >= TIMESTAMP '2024-12-01' AS refreshed
FROM retail_transactions
WHERE invoicedate IS NOT NULL AND quantity IS NOT NULL AND unitprice IS NOT NULL
GROUP BY sale_date, country
