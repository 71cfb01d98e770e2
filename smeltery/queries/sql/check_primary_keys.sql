-- uses: silver_customers, silver_products, silver_demographics, silver_locations, silver_categories
SELECT layer, table_name, upper(rtrim(given, ' ')) AS key_value, count(*) AS row_count
FROM (
    SELECT 'bronze', 'crm_cust_info', cst_id::VARCHAR FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_prd_info', prd_id::VARCHAR FROM crm_prd_info
    UNION ALL SELECT 'bronze', 'erp_cust_az12', cid FROM erp_cust_az12
    UNION ALL SELECT 'bronze', 'erp_loc_a101', cid FROM erp_loc_a101
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', id FROM erp_px_cat_g1v2
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id::VARCHAR FROM silver_customers
    UNION ALL SELECT 'silver', 'crm_prd_info', prd_id::VARCHAR FROM silver_products
    UNION ALL SELECT 'silver', 'erp_cust_az12', cid FROM silver_demographics
    UNION ALL SELECT 'silver', 'erp_loc_a101', cid FROM silver_locations
    UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', id FROM silver_categories
) AS keys(layer, table_name, given)
GROUP BY layer, table_name, key_value
HAVING key_value IS NULL OR row_count > 1
