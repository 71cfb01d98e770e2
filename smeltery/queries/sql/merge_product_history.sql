-- uses: merged_raw_products
WITH crm_prd_info AS (FROM merged_raw_products)
SELECT * EXCLUDE (dwh_create_date), (prd_id IN (SELECT prd_id FROM bronze_products)) IS TRUE AS delivered
FROM (${silver_products})
