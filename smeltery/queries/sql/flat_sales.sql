-- uses: fact_sales
SELECT fact_sales.*, dim_products.* EXCLUDE (product_key), dim_customers.* EXCLUDE (customer_key)
FROM fact_sales
LEFT JOIN dim_products ON dim_products.product_key = fact_sales.product_key
LEFT JOIN dim_customers ON dim_customers.customer_key = fact_sales.customer_key
