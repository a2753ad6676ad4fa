WITH calendar AS (
    SELECT unnest(generate_series(min(loaded_at::DATE), max(loaded_at::DATE), INTERVAL 1 DAY))::DATE AS load_date
    FROM retail_transactions
), daily AS (
    SELECT load_date, count(loaded_at) AS row_count
    FROM calendar LEFT JOIN retail_transactions ON loaded_at::DATE = load_date
    GROUP BY load_date
), rated AS (
    SELECT *, (
        SELECT if(count(*) = 8, median(earlier.row_count), NULL)
        FROM daily AS earlier
        WHERE daily.load_date - earlier.load_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    ) AS baseline
    FROM daily
)
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN row_count < baseline / 2 THEN 'low'
               WHEN row_count > baseline * 2 THEN 'high' ELSE 'normal' END AS status
FROM rated
