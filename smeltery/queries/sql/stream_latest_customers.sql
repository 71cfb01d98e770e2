-- uses: silver_customers
SELECT * EXCLUDE (dwh_create_date)
FROM silver_customers
JOIN (SELECT cst_id, count(*) AS records_seen FROM crm_cust_info GROUP BY cst_id) USING (cst_id)
