-- uses: fact_sales
SELECT customer_key, customer_id, country,
       count(DISTINCT order_number) AS order_count, count(DISTINCT product_key) AS product_count,
       coalesce(sum(sales_amount), 0)::BIGINT AS total_amount,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (DATE '2025-01-01' - max(order_date))::INTEGER AS recency_days
FROM dim_customers
LEFT JOIN fact_sales USING (customer_key)
GROUP BY ALL
