-- uses: flat_sales
SELECT product_line, maintenance, marital_status, count(*) AS line_count,
       sum(sales_amount)::BIGINT AS total_amount, sum(quantity)::BIGINT AS total_quantity
FROM flat_sales
GROUP BY ALL
