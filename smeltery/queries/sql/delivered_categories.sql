-- uses: bronze_categories
WITH erp_px_cat_g1v2 AS (FROM bronze_categories WHERE id IS NOT NULL)
SELECT * EXCLUDE (dwh_create_date)
FROM (${silver_categories})
