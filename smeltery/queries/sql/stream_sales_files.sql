-- uses: bronze_sales
WITH crm_sales_details AS (FROM bronze_sales)
SELECT * EXCLUDE (dwh_create_date)
FROM (${silver_sales})
