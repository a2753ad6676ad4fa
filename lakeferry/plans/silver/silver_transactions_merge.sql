WITH ranked AS (
    SELECT *, (description, quantity, invoicedate, unitprice, customerid, country) AS record,
           row_number() OVER (
               PARTITION BY invoiceno, stockcode
               ORDER BY loaded_at DESC, invoicedate DESC NULLS LAST, quantity DESC NULLS LAST,
                        unitprice DESC NULLS LAST, description DESC NULLS LAST, customerid DESC NULLS LAST,
                        country DESC NULLS LAST
           ) AS age
    FROM retail_transactions
    WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL
), start AS (
    SELECT invoiceno, stockcode, arg_min(record, age) AS first_record
    FROM ranked
    WHERE loaded_at < TIMESTAMP '2024-10-01'
    GROUP BY ALL
)
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country, loaded_at,
       CASE WHEN start.invoiceno IS NULL THEN 'inserted' WHEN record IS DISTINCT FROM first_record THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ranked LEFT JOIN start USING (invoiceno, stockcode)
WHERE age = 1
