-- uses: sales_verdicts, dim_customers, dim_products
WITH judged AS (
    SELECT *,
           CASE WHEN customers IS NULL THEN 'unknown_customer'
                WHEN products IS NULL THEN 'unknown_product'
                WHEN sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt THEN 'sales_dates'
                WHEN reason IS NOT NULL THEN 'sales_measures'
                ELSE 'passed' END AS outcome
    FROM sales_verdicts
    LEFT JOIN (SELECT customer_id, count(*) AS customers FROM dim_customers GROUP BY ALL)
        ON customer_id = sls_cust_id
    LEFT JOIN (
        SELECT upper(rtrim(product_number, ' ')) AS number, count(*) AS products
        FROM dim_products GROUP BY ALL
    ) ON number = upper(rtrim(sls_prd_key, ' '))
)
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, outcome, count(*) AS line_count,
       sum(sls_sales)::BIGINT AS total_amount,
       sum(if(outcome = 'passed', customers * products, 0))::BIGINT AS released_facts
FROM judged
GROUP BY ALL
