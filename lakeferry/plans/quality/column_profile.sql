WITH cells (column_name, text, number) AS (
    SELECT 'quantity', CAST(quantity AS VARCHAR), CAST(quantity AS DECIMAL(38, 4)) FROM retail_transactions
    UNION ALL SELECT 'unitprice', CAST(unitprice AS VARCHAR), unitprice FROM retail_transactions
    UNION ALL SELECT 'invoicedate', strftime(invoicedate, '%Y-%m-%d %H:%M:%S.%f'), epoch_us(invoicedate)
              FROM retail_transactions
    UNION ALL SELECT 'invoiceno', invoiceno, NULL FROM retail_transactions
    UNION ALL SELECT 'stockcode', stockcode, NULL FROM retail_transactions
    UNION ALL SELECT 'description', description, NULL FROM retail_transactions
    UNION ALL SELECT 'customerid', customerid, NULL FROM retail_transactions
    UNION ALL SELECT 'country', country, NULL FROM retail_transactions
), counts AS (
    SELECT *, count(*) AS copies, column_name NOT IN ('quantity', 'unitprice', 'invoicedate') AS is_text
    FROM cells
    GROUP BY ALL
)
SELECT column_name, max(if(text IS NULL, copies, 0)) AS null_count, count(text) AS distinct_count,
       any_value(text ORDER BY number, text) AS min_value, any_value(text ORDER BY number DESC, text DESC) AS max_value,
       any_value(text ORDER BY copies DESC, number, text) AS top_value, max(if(text IS NULL, 0, copies)) AS top_count,
       CASE WHEN is_text THEN CAST(max(length(text)) AS INTEGER) END AS max_length,
       CASE WHEN is_text THEN CAST(sum(if(text LIKE ' %' OR text LIKE '% ', copies, 0)) AS BIGINT) END AS padded_count
FROM counts
GROUP BY column_name, is_text
