-- uses: fact_sales
SELECT *, row_number() OVER best_first AS sales_rank,
       sum(total_amount) OVER best_first / nullif(sum(total_amount) OVER (), 0) AS cumulative_share
FROM (
    SELECT product.product_key, product_number, category, count(fact.product_key) AS line_count,
           count(DISTINCT customer_key) AS customer_count,
           coalesce(sum(sales_amount), 0)::BIGINT AS total_amount,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity, max(order_date) AS last_order_date
    FROM dim_products AS product
    LEFT JOIN fact_sales AS fact ON fact.product_key = product.product_key
    GROUP BY ALL
)
WINDOW best_first AS (ORDER BY total_amount DESC, product_key)
