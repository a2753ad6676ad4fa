WITH returned AS (
    SELECT *, row_number() OVER () AS return_no FROM retail_transactions WHERE quantity < 0
)
SELECT returned.invoiceno AS return_invoiceno, returned.customerid, returned.stockcode,
       returned.invoicedate AS returned_at, -returned.quantity::BIGINT AS returned_units,
       sale.invoiceno AS sale_invoiceno, sale.invoicedate AS sold_at, sale.quantity::BIGINT AS sold_units,
       CAST(returned.invoicedate::DATE - sale.invoicedate::DATE AS INTEGER) AS days_to_return
FROM returned
LEFT JOIN (SELECT * FROM retail_transactions WHERE quantity > 0) AS sale
    ON sale.customerid = returned.customerid AND sale.stockcode = returned.stockcode
    AND sale.invoicedate <= returned.invoicedate
QUALIFY row_number() OVER (
    PARTITION BY return_no ORDER BY sale.invoicedate DESC, sale.invoiceno DESC NULLS LAST, sale.quantity DESC
) = 1
