-- uses: silver_sales
WITH purchases AS (
    SELECT sls_cust_id, sls_order_dt,
           date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id))::DATE AS cohort_month
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sls_order_dt)::INTEGER AS months_since,
       count(DISTINCT sls_cust_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM purchases
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
