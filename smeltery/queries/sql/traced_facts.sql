-- uses: silver_sales, dim_products, dim_customers
FROM (
    SELECT sls_ord_num, product_key, customer_key, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
           sls_quantity, sls_price, sls_prd_key, sls_cust_id
    FROM silver_sales
    LEFT JOIN dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
    LEFT JOIN dim_customers ON customer_id = sls_cust_id
) AS facts(order_number, product_key, customer_key, order_date, shipping_date, due_date,
           sales_amount, quantity, price, source_product, source_customer)
