WITH lines AS (
    SELECT *, year(invoicedate)::INTEGER AS sale_year, month(invoicedate)::INTEGER AS sale_month
    FROM retail_transactions
    WHERE invoicedate IS NOT NULL AND quantity IS NOT NULL AND unitprice IS NOT NULL
)
SELECT CASE grouping(sale_year, sale_month, country) WHEN 0 THEN 'country' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
            ELSE 'total' END AS level_name,
       sale_year, sale_month, country, count(*) AS line_count, count(DISTINCT customerid) AS customers,
       sum(quantity::BIGINT * unitprice) AS revenue
FROM lines
GROUP BY ROLLUP (sale_year, sale_month, country)
