WITH records AS (
    SELECT * FROM customer_demographics
    QUALIFY row_number() OVER (PARTITION BY customer_id, exported_at ORDER BY record_no DESC) = 1
)
SELECT invoiceno, stockcode, invoicedate, customerid, quantity,
       CAST(quantity::BIGINT * unitprice AS DECIMAL(38, 4)) AS amount, exported_at AS crm_as_of, age, city, occupation
FROM retail_transactions
ASOF LEFT JOIN records ON customerid = customer_id AND invoicedate >= exported_at
