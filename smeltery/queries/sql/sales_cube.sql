-- uses: flat_sales
SELECT grouping(order_year, country, category)::INTEGER AS rollup_level, order_year, country, category,
       count(*) AS line_count,
       sum(sales_amount)::BIGINT AS total_amount, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS order_count
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM flat_sales)
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
