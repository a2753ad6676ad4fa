SELECT invoiceno, stockcode, description, quantity,
       replace(strftime(invoicedate, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS invoicedate,
       CAST(unitprice AS VARCHAR) AS unitprice, customerid, country,
       strftime(sales.invoicedate, 'year=%Y/month=%m/day=%d') AS folder,
       max(sales.invoicedate) OVER () AS saved_watermark
FROM retail_transactions AS sales
WHERE sales.invoicedate > TIMESTAMP '2009-12-01'
