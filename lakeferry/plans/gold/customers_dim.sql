SELECT customerid, any_value(country ORDER BY invoicedate DESC, country DESC) AS country,
       min(invoicedate) AS first_seen, max(invoicedate) AS last_seen, count(DISTINCT invoiceno) AS invoices,
       count(*) AS line_count, coalesce(sum(quantity::BIGINT * unitprice), 0) AS revenue
FROM retail_transactions
WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL
GROUP BY customerid
