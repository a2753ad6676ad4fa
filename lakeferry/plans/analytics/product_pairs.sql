WITH members AS (
    SELECT invoiceno, stockcode, count(*) OVER (PARTITION BY stockcode) AS baskets
    FROM retail_transactions
    WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL AND quantity > 0
    GROUP BY invoiceno, stockcode
)
SELECT a.stockcode AS product_a, b.stockcode AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence_a_to_b,
       count(*) * (SELECT count(DISTINCT invoiceno) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a
JOIN members AS b ON a.invoiceno = b.invoiceno AND a.stockcode < b.stockcode
GROUP BY a.stockcode, b.stockcode, a.baskets, b.baskets
HAVING count(*) >= 5
