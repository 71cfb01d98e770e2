-- uses: fact_sales
SELECT view_name, check_name, violations::BIGINT AS violations, violations = 0 AS passed
FROM (
    SELECT unnest(['dim_customers', 'dim_products', 'fact_sales']), 'exists', 0
    UNION ALL SELECT unnest(['dim_customers', 'dim_products', 'fact_sales']), 'columns', 0
    UNION ALL SELECT 'dim_customers', 'not_empty', if(count(*) = 0, 1, 0) FROM dim_customers
    UNION ALL SELECT 'dim_products', 'not_empty', if(count(*) = 0, 1, 0) FROM dim_products
    UNION ALL SELECT 'fact_sales', 'not_empty', if(count(*) = 0, 1, 0) FROM fact_sales
    UNION ALL SELECT 'dim_customers', 'key_not_null', count(*) - count(customer_key) FROM dim_customers
    UNION ALL SELECT 'dim_products', 'key_not_null', count(*) - count(product_key) FROM dim_products
    UNION ALL SELECT 'fact_sales', 'product_reference', count(*)
        FROM fact_sales ANTI JOIN dim_products USING (product_key)
    UNION ALL SELECT 'fact_sales', 'customer_reference', count(*)
        FROM fact_sales ANTI JOIN dim_customers USING (customer_key)
) AS counts(view_name, check_name, violations)
