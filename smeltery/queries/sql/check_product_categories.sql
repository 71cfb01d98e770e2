-- uses: silver_products, silver_categories
SELECT prd_id, cat_id, prd_key, prd_nm, prd_start_dt
FROM silver_products
ANTI JOIN silver_categories ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
