-- uses: silver_sales
SELECT sls_ord_num AS order_number, count(*) AS line_count,
       count(DISTINCT sls_cust_id) > 1 AS several_customers,
       count(DISTINCT sls_order_dt) > 1 AS several_dates,
       count(DISTINCT sls_cust_id IS NULL) > 1 AS partly_anonymous,
       count(DISTINCT sls_order_dt IS NULL) > 1 AS partly_undated
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING several_customers OR several_dates OR partly_anonymous OR partly_undated
