-- uses: judged_lines
SELECT v[1] AS sls_ord_num, v[2] AS sls_prd_key, try_cast(v[3] AS BIGINT) AS sls_cust_id,
       try_cast(v[4] AS INTEGER) AS sls_order_dt, try_cast(v[5] AS INTEGER) AS sls_ship_dt,
       try_cast(v[6] AS INTEGER) AS sls_due_dt, try_cast(v[7] AS INTEGER) AS sls_sales,
       try_cast(v[8] AS INTEGER) AS sls_quantity, try_cast(v[9] AS INTEGER) AS sls_price
FROM judged_lines
WHERE feed = 'crm_sales_details' AND reason IS NULL
