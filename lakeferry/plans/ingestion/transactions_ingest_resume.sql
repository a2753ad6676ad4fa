WITH state AS (
    SELECT coalesce(max(CAST(content ->> 'last_watermark_value' AS TIMESTAMP)), TIMESTAMP '2009-12-01') AS mark
    FROM state_files
    WHERE file_name = 'retail_transactions_load_state.json'
)
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country,
       mark AS previous_watermark, max(invoicedate) OVER () AS saved_watermark
FROM retail_transactions JOIN state ON invoicedate > mark
