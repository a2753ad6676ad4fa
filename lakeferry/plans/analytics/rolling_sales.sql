WITH lines AS (
    SELECT country, invoicedate::DATE AS sale_date, customerid, sum(quantity::BIGINT * unitprice) AS amount
    FROM retail_transactions
    WHERE invoicedate IS NOT NULL AND quantity IS NOT NULL AND unitprice IS NOT NULL
    GROUP BY ALL
)
SELECT this.country, this.sale_date, sum(amount) FILTER (lines.sale_date = this.sale_date) AS revenue,
       sum(amount) FILTER (lines.sale_date > this.sale_date - 7) AS revenue_7d, sum(amount) AS revenue_28d,
       count(DISTINCT customerid) AS customers_28d
FROM (SELECT DISTINCT country, sale_date FROM lines) AS this
JOIN lines ON lines.country IS NOT DISTINCT FROM this.country
    AND lines.sale_date BETWEEN this.sale_date - 27 AND this.sale_date
GROUP BY this.country, this.sale_date
