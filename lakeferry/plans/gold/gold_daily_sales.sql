SELECT invoicedate::DATE AS sale_date, country, count(*) AS line_count, count(DISTINCT invoiceno) AS invoices,
       count(DISTINCT customerid) AS customers, CAST(sum(quantity) AS BIGINT) AS net_units,
       sum(quantity::BIGINT * unitprice) AS revenue, sum(-least(quantity::BIGINT, 0) * unitprice) AS returned
FROM retail_transactions
WHERE invoicedate IS NOT NULL AND quantity IS NOT NULL AND unitprice IS NOT NULL
GROUP BY sale_date, country
