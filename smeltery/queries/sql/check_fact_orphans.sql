-- uses: traced_facts
SELECT order_number, order_date, sales_amount, source_product, source_customer,
       product_key IS NULL AS missing_product, customer_key IS NULL AS missing_customer
FROM traced_facts
WHERE missing_product OR missing_customer
