-- uses: dim_customers, dim_products, silver_sales
WITH repeated AS (
    SELECT dimension, business_key, count(*) AS dimension_rows
    FROM (
        SELECT 'dim_customers', customer_id::VARCHAR FROM dim_customers
        UNION ALL SELECT 'dim_products', upper(rtrim(product_number, ' ')) FROM dim_products
    ) AS members(dimension, business_key)
    WHERE business_key IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
), lines(dimension, line_key, amount) AS (
    SELECT 'dim_customers', sls_cust_id::VARCHAR, sls_sales FROM silver_sales
    UNION ALL SELECT 'dim_products', upper(rtrim(sls_prd_key, ' ')), sls_sales FROM silver_sales
)
SELECT repeated.*, count(line_key) AS sales_lines,
       count(line_key) * (dimension_rows - 1) AS extra_lines,
       coalesce(sum(amount), 0)::BIGINT * (dimension_rows - 1) AS extra_amount
FROM repeated
LEFT JOIN lines ON lines.dimension = repeated.dimension AND line_key = business_key
GROUP BY repeated.dimension, business_key, dimension_rows
