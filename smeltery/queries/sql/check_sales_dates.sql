-- uses: silver_sales
SELECT * EXCLUDE (dwh_create_date),
       (sls_order_dt > sls_ship_dt) IS TRUE AS after_shipping,
       (sls_order_dt > sls_due_dt) IS TRUE AS after_due
FROM silver_sales
WHERE after_shipping OR after_due
