-- uses: silver_sales, dim_products
SELECT sls_order_dt AS order_date, category, count(*) AS line_count,
       sum(sls_sales)::BIGINT AS total_amount, sum(sls_quantity)::BIGINT AS total_quantity
FROM silver_sales
LEFT JOIN dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
GROUP BY ALL
