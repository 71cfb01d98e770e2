-- uses: silver_sales, delivered_customers
SELECT pending.*, cst_id IS NOT NULL AS resolved, cst_key AS customer_number
FROM (
    SELECT sls_cust_id AS customer_id, count(*) AS line_count, sum(sls_sales)::BIGINT AS total_amount,
           min(sls_order_dt) AS first_order_date
    FROM silver_sales
    ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
    WHERE sls_cust_id IS NOT NULL
    GROUP BY sls_cust_id
) AS pending
LEFT JOIN delivered_customers ON cst_id = customer_id
