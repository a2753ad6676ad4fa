WITH lines AS (
    SELECT *, quantity::BIGINT * unitprice AS amount, loaded_at > invoicedate + INTERVAL 24 HOUR AS late
    FROM retail_transactions
    WHERE invoicedate IS NOT NULL AND quantity IS NOT NULL AND unitprice IS NOT NULL
)
SELECT date_trunc('hour', invoicedate) AS hour_start, country,
       count(*) FILTER (NOT late) AS line_count, coalesce(sum(amount) FILTER (NOT late), 0) AS revenue,
       count(*) FILTER (late) AS late_lines, coalesce(sum(amount) FILTER (late), 0) AS late_revenue
FROM lines
GROUP BY ALL
