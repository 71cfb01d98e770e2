-- uses: silver_products
FROM (
    SELECT 'bronze' AS layer, prd_id, prd_key, prd_nm, prd_cost FROM crm_prd_info
    UNION ALL SELECT 'silver', prd_id, prd_key, prd_nm, prd_cost FROM silver_products
)
WHERE (prd_cost >= 0) IS NOT TRUE
