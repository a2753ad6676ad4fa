WITH products AS (
    SELECT stockcode, sum(quantity::BIGINT * unitprice) AS revenue
    FROM retail_transactions
    WHERE stockcode IS NOT NULL
    GROUP BY stockcode
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER in_turn AS place, sum(revenue) OVER in_turn AS through, sum(revenue) OVER () AS total
    FROM products
    WINDOW in_turn AS (ORDER BY revenue DESC, stockcode)
)
SELECT stockcode, place, revenue, through::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (through - revenue) * 100 < total * 80 THEN 'A' WHEN (through - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
