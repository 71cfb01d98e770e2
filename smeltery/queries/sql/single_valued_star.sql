-- uses: silver_sales, surviving_products, surviving_customers
SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
       sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
       sls_quantity AS quantity, sls_price AS price,
       surviving_products.* EXCLUDE (product_key), surviving_customers.* EXCLUDE (customer_key)
FROM silver_sales
LEFT JOIN surviving_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
LEFT JOIN surviving_customers ON customer_id = sls_cust_id
