SELECT invoiceno, stockcode, count(*) AS row_count,
       count(DISTINCT (description, quantity, invoicedate, unitprice, customerid, country)) AS versions,
       versions > 1 AS conflict, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM retail_transactions
WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL
GROUP BY invoiceno, stockcode
HAVING count(*) > 1
