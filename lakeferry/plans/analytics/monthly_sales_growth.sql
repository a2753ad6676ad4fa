WITH monthly AS (
    SELECT country, date_trunc('month', invoicedate)::DATE AS month_start, sum(quantity::BIGINT * unitprice) AS revenue
    FROM retail_transactions
    WHERE invoicedate IS NOT NULL AND quantity IS NOT NULL AND unitprice IS NOT NULL
    GROUP BY ALL
)
SELECT this.country, this.month_start, this.revenue,
       sum(other.revenue) FILTER (other.month_start = this.month_start - INTERVAL 1 MONTH) AS previous_month,
       sum(other.revenue) FILTER (other.month_start = this.month_start - INTERVAL 12 MONTH) AS previous_year,
       if(previous_year > 0, (this.revenue - previous_year)::DOUBLE / previous_year::DOUBLE, NULL) AS year_growth,
       sum(other.revenue) FILTER (year(other.month_start) = year(this.month_start)) AS year_to_date
FROM monthly AS this
JOIN monthly AS other ON other.country IS NOT DISTINCT FROM this.country AND other.month_start <= this.month_start
GROUP BY this.country, this.month_start, this.revenue
