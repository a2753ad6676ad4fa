WITH in_time AS (
    SELECT * FROM retail_transactions
    WHERE customerid IS NOT NULL AND stockcode IS NOT NULL AND loaded_at <= invoicedate + INTERVAL 7 DAY
), returned AS (
    SELECT customerid, stockcode, invoicedate AS returned_at, CAST(-sum(quantity) AS BIGINT) AS returned_units
    FROM in_time
    WHERE quantity < 0
    GROUP BY ALL
)
SELECT returned.*, count(sale.quantity) AS sale_lines, CAST(coalesce(sum(sale.quantity), 0) AS BIGINT) AS bought_units,
       returned_units > bought_units AS exceeds
FROM returned
LEFT JOIN (SELECT * FROM in_time WHERE quantity > 0) AS sale
    ON sale.customerid = returned.customerid AND sale.stockcode = returned.stockcode
    AND sale.invoicedate BETWEEN returned_at - INTERVAL 30 DAY AND returned_at
GROUP BY returned.customerid, returned.stockcode, returned_at, returned_units
