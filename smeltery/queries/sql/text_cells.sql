-- uses: silver_customers, silver_products, silver_demographics, silver_categories
SELECT layer, table_name, unnest(names) AS column_name, unnest(texts) AS text
FROM (
    SELECT layer, 'crm_cust_info',
           ['cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr'],
           [cst_firstname, cst_lastname, cst_marital_status, cst_gndr]
    FROM (SELECT 'bronze' AS layer, * FROM crm_cust_info
          UNION ALL BY NAME SELECT 'silver' AS layer, * FROM silver_customers)
    UNION ALL
    SELECT layer, 'crm_prd_info', ['prd_nm', 'prd_line'], [prd_nm, prd_line]
    FROM (SELECT 'bronze' AS layer, * FROM crm_prd_info
          UNION ALL BY NAME SELECT 'silver' AS layer, * FROM silver_products)
    UNION ALL
    SELECT layer, 'erp_cust_az12', ['gen'], [gen]
    FROM (SELECT 'bronze' AS layer, * FROM erp_cust_az12
          UNION ALL BY NAME SELECT 'silver' AS layer, * FROM silver_demographics)
    UNION ALL
    SELECT layer, 'erp_px_cat_g1v2', ['cat', 'subcat', 'maintenance'], [cat, subcat, maintenance]
    FROM (SELECT 'bronze' AS layer, * FROM erp_px_cat_g1v2
          UNION ALL BY NAME SELECT 'silver' AS layer, * FROM silver_categories)
) AS records(layer, table_name, names, texts)
