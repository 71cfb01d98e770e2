-- uses: silver_locations
SELECT 'bronze' AS layer, cid, cntry FROM erp_loc_a101
UNION ALL SELECT 'silver', cid, cntry FROM silver_locations
