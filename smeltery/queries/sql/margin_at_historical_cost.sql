-- uses: silver_sales, silver_products
SELECT year(sls_order_dt)::INTEGER AS order_year, prd_line AS product_line, count(*) AS line_count,
       (sum(sls_sales) FILTER (is_costed))::BIGINT AS total_amount,
       (sum(sls_quantity::BIGINT * prd_cost) FILTER (is_costed))::BIGINT AS total_cost,
       total_amount - total_cost AS margin
FROM (
    SELECT *, prd_line IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS is_costed
    FROM (SELECT *, row_number() OVER () AS line_id FROM silver_sales)
    LEFT JOIN silver_products
        ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
       AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE '9999-12-31')
    QUALIFY row_number() OVER (
        PARTITION BY line_id
        ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC, prd_line DESC) = 1
)
GROUP BY order_year, product_line
