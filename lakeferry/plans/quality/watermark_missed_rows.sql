WITH polled AS (
    SELECT loaded_at, invoicedate, (epoch_us(loaded_at) + 29999999) // 30000000 AS poll FROM retail_transactions
), marked AS (
    SELECT *, greatest(max(invoicedate) OVER earlier_polls, TIMESTAMP '2009-12-01') AS mark
    FROM polled
    WINDOW earlier_polls AS (ORDER BY poll RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT loaded_at::DATE AS load_date, count(*) AS rows_loaded, count(*) FILTER (invoicedate > mark) AS extracted,
       count(*) FILTER (invoicedate IS NULL) AS missed_null, count(*) FILTER (invoicedate = mark) AS missed_tie,
       count(*) FILTER (invoicedate < mark) AS missed_late
FROM marked
GROUP BY load_date
