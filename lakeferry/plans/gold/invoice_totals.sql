SELECT invoiceno, min(invoicedate) AS invoiced_at, min(customerid) AS customerid, min(country) AS country,
       count(*) AS line_count, count(DISTINCT stockcode) AS products,
       coalesce(sum(quantity::BIGINT * unitprice), 0) AS total,
       count(*) FILTER (quantity IS NULL OR unitprice IS NULL) AS unpriced_lines,
       coalesce(min(quantity) < 0, false) AS is_return
FROM retail_transactions
WHERE invoiceno IS NOT NULL
GROUP BY invoiceno
