SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt,
       if(amount_fault = 'none', sls_sales, implied) AS sls_sales,
       sls_quantity,
       if(price_fault = 'none', sls_price, per_unit) AS sls_price,
       sls_sales AS raw_amount, amount_fault, price_fault
FROM (
    SELECT *,
           list_transform([sls_order_dt, sls_ship_dt, sls_due_dt], lambda n:
               if(n BETWEEN 10000000 AND 99999999, try_strptime(n::VARCHAR, '%Y%m%d')::DATE, NULL))
               AS days,
           sls_quantity * abs(sls_price) AS implied,
           sls_sales // nullif(sls_quantity, 0) AS per_unit,
           CASE WHEN sls_sales IS NULL THEN 'missing'
                WHEN sls_sales <= 0 THEN 'not_positive'
                WHEN sls_sales <> implied THEN 'mismatch'
                ELSE 'none' END AS amount_fault,
           CASE WHEN sls_price IS NULL THEN 'missing'
                WHEN sls_price <= 0 THEN 'not_positive'
                ELSE 'none' END AS price_fault
    FROM crm_sales_details
)
