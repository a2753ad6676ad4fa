WITH cleaned AS (
    SELECT upper(trim(stockcode, ' ')) AS code, nullif(trim(description, ' '), '') AS text,
           invoicedate, unitprice, quantity, count(*) OVER (PARTITION BY code, text) AS uses
    FROM retail_transactions
    WHERE invoicedate IS NOT NULL AND code <> ''
)
SELECT code AS stockcode, any_value(text ORDER BY uses DESC, text) AS description, count(DISTINCT text) AS descriptions,
       first(unitprice ORDER BY invoicedate DESC, unitprice DESC) FILTER (unitprice > 0) AS latest_price,
       min(invoicedate) AS first_seen, max(invoicedate) AS last_seen,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS net_units
FROM cleaned
GROUP BY code
