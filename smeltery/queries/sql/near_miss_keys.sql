-- uses: silver_customers, silver_products, silver_sales, silver_demographics, silver_locations
WITH spellings AS (
    SELECT *, upper(rtrim(key_value, ' ')) AS exact,
           regexp_replace(upper(key_value), '[^\pL\pN]', '', 'g') AS bare,
           if(table_name LIKE 'erp%', regexp_replace(bare, '^(NAS)+', ''), bare) AS loose
    FROM (
        SELECT 'erp_cust_az12', cid, false FROM silver_demographics
        UNION ALL SELECT 'erp_loc_a101', cid, false FROM silver_locations
        UNION ALL SELECT 'crm_sales_details', sls_prd_key, false FROM silver_sales
        UNION ALL SELECT 'erp_cust_az12', cst_key, true FROM silver_customers
        UNION ALL SELECT 'erp_loc_a101', cst_key, true FROM silver_customers
        UNION ALL SELECT 'crm_sales_details', prd_key, true FROM silver_products
                  WHERE prd_end_dt IS NULL
    ) AS keys(table_name, key_value, is_master)
),
masters AS (FROM spellings WHERE is_master),
unmatched AS (
    SELECT table_name, key_value, loose, count(*) AS row_count
    FROM spellings ANTI JOIN masters USING (table_name, exact)
    WHERE loose <> ''
    GROUP BY ALL
)
SELECT table_name, unmatched.key_value, row_count,
       min(exact) AS suggested_key, count(DISTINCT exact) > 1 AS is_ambiguous
FROM unmatched
JOIN masters USING (table_name, loose)
GROUP BY ALL
