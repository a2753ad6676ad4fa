WITH fetched AS (
    SELECT invoicedate, (row_number() OVER (ORDER BY invoicedate) - 1) // 10000 AS fetch_no
    FROM retail_transactions
    WHERE invoicedate > TIMESTAMP '2009-12-01'
)
SELECT fetch_no, count(*) AS row_count, min(invoicedate) AS first_invoicedate, max(invoicedate) AS last_invoicedate,
       coalesce(lead(min(invoicedate)) OVER (ORDER BY fetch_no) = max(invoicedate), false) AS splits_tie
FROM fetched
GROUP BY fetch_no
