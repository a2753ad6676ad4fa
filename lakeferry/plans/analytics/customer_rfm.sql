WITH customers AS (
    SELECT customerid, CAST(max(max(invoicedate::DATE)) OVER () - max(invoicedate::DATE) AS INTEGER) AS recency_days,
           count(DISTINCT invoiceno) AS invoices, sum(quantity::BIGINT * unitprice) AS spend
    FROM retail_transactions
    WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL AND quantity > 0 AND unitprice > 0
    GROUP BY customerid
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM customers
