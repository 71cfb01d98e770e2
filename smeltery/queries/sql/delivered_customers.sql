-- uses: bronze_customers
WITH crm_cust_info AS (FROM bronze_customers)
SELECT * EXCLUDE (dwh_create_date)
FROM (${silver_customers})
