-- uses: fact_sales
SELECT count(*) AS line_count,
       sum(sales_amount)::BIGINT AS total_amount, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count,
       count(DISTINCT product_key) AS product_count,
       total_amount / nullif(order_count, 0) AS amount_per_order
FROM fact_sales
