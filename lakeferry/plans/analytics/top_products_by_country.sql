WITH products AS (
    SELECT country, date_trunc('quarter', invoicedate)::DATE AS quarter_start, stockcode,
           sum(quantity::BIGINT * unitprice) AS revenue, CAST(sum(quantity) AS BIGINT) AS net_units
    FROM retail_transactions
    WHERE stockcode IS NOT NULL AND invoicedate IS NOT NULL AND quantity IS NOT NULL AND unitprice IS NOT NULL
    GROUP BY ALL
)
SELECT country, quarter_start, CAST(row_number() OVER (market ORDER BY revenue DESC, stockcode) AS INTEGER) AS place,
       stockcode, revenue, net_units,
       if(sum(revenue) OVER market > 0, revenue::DOUBLE / (sum(revenue) OVER market)::DOUBLE, NULL) AS share
FROM products
WINDOW market AS (PARTITION BY country, quarter_start)
QUALIFY place <= 10
