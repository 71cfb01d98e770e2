-- uses: silver_sales
SELECT sls_ord_num AS order_number, min(sls_cust_id) AS customer_id, min(sls_order_dt) AS order_date,
       max(sls_ship_dt) AS shipping_date, min(sls_due_dt) AS due_date, count(*) AS line_count,
       sum(sls_sales)::BIGINT AS total_amount, sum(sls_quantity)::BIGINT AS total_quantity,
       bool_or(sls_ship_dt > sls_due_dt) AS shipped_late
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY ALL
