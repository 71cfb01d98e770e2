-- uses: bronze_products
FROM bronze_products WHERE prd_id IS NOT NULL
UNION ALL
FROM crm_prd_info ANTI JOIN bronze_products USING (prd_id)
