WITH daily AS (
    SELECT stockcode, invoicedate::DATE AS sale_date, unitprice
    FROM retail_transactions
    WHERE stockcode IS NOT NULL AND invoicedate IS NOT NULL AND quantity > 0 AND unitprice > 0
    GROUP BY stockcode, sale_date, unitprice
    QUALIFY row_number() OVER (PARTITION BY stockcode, sale_date ORDER BY count(*) DESC, unitprice DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY sale_date)
            - row_number() OVER (PARTITION BY stockcode, unitprice ORDER BY sale_date) AS run
    FROM daily
)
SELECT stockcode, min(sale_date) AS valid_from, lead(min(sale_date)) OVER in_turn AS valid_to, unitprice,
       lag(unitprice) OVER in_turn AS previous_price, CAST(count(*) AS INTEGER) AS selling_days
FROM runs
GROUP BY stockcode, unitprice, run
WINDOW in_turn AS (PARTITION BY stockcode ORDER BY min(sale_date))
