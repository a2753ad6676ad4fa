WITH lines AS (
    SELECT regexp_extract(object_path, '^.*/') AS folder, true AS before,
           NOT starts_with(object_path, 'bronze/shop/transactions/') AS after
    FROM bronze_lines
    UNION ALL
    SELECT strftime(invoicedate, 'bronze/shop/transactions/year=%Y/month=%m/day=%d/'), false, true
    FROM retail_transactions
    WHERE invoicedate > TIMESTAMP '2009-12-01'
)
SELECT folder, count(*) FILTER (before) AS lines_before, count(*) FILTER (after) AS lines_after
FROM lines
GROUP BY folder
