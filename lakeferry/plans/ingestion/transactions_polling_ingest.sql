WITH RECURSIVE polls (poll_no, poll_at, rows_landed, mark_before, mark_after, empty_polls) AS (
    SELECT 0, TIMESTAMP '2023-01-01', CAST(0 AS BIGINT), CAST(NULL AS TIMESTAMP), TIMESTAMP '2009-12-01', 0
    UNION ALL
    SELECT poll_no + 1, poll_at + INTERVAL 3 MONTH, count(invoicedate), mark_after,
           coalesce(max(invoicedate), mark_after), if(count(invoicedate) = 0, empty_polls + 1, 0)
    FROM polls
    LEFT JOIN retail_transactions ON loaded_at < poll_at + INTERVAL 3 MONTH AND invoicedate > mark_after
    WHERE empty_polls < 5
    GROUP BY poll_no, poll_at, mark_after, empty_polls
)
SELECT * FROM polls WHERE poll_no > 0
