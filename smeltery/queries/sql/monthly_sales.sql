-- uses: flat_sales
WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
           sum(sales_amount)::BIGINT AS total_amount, sum(quantity)::BIGINT AS total_quantity
    FROM flat_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT months.*,
       sum(months.total_amount) OVER (
           PARTITION BY months.category, year(months.order_month) ORDER BY months.order_month
       )::BIGINT AS ytd_amount,
       earlier.total_amount AS prior_year_amount,
       (months.total_amount - earlier.total_amount) / nullif(earlier.total_amount, 0) AS yoy_growth
FROM months
LEFT JOIN months AS earlier
    ON earlier.category IS NOT DISTINCT FROM months.category
   AND earlier.order_month = months.order_month - INTERVAL 1 YEAR
