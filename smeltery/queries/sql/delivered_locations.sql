-- uses: bronze_locations
WITH erp_loc_a101 AS (FROM bronze_locations WHERE cid IS NOT NULL)
SELECT * EXCLUDE (dwh_create_date)
FROM (${silver_locations})
