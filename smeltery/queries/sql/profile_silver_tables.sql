-- uses: silver_customers, silver_products, silver_sales, silver_demographics, silver_locations, silver_categories
WITH every_row AS (
    SELECT 'crm_cust_info' AS table_name, * FROM silver_customers
    UNION ALL BY NAME SELECT 'crm_prd_info' AS table_name, * FROM silver_products
    UNION ALL BY NAME SELECT 'crm_sales_details' AS table_name, * FROM silver_sales
    UNION ALL BY NAME SELECT 'erp_cust_az12' AS table_name, * FROM silver_demographics
    UNION ALL BY NAME SELECT 'erp_loc_a101' AS table_name, * FROM silver_locations
    UNION ALL BY NAME SELECT 'erp_px_cat_g1v2' AS table_name, * FROM silver_categories
), figures AS (
    UNPIVOT (
        SELECT table_name, count(*) AS row_count,
               struct_pack(filled := count(COLUMNS(* EXCLUDE (table_name))),
                           low := min(COLUMNS(* EXCLUDE (table_name)))::VARCHAR,
                           high := max(COLUMNS(* EXCLUDE (table_name)))::VARCHAR)
        FROM every_row
        GROUP BY table_name
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE found
), declared AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('crm_cust_info', ['cst_id', 'cst_key', 'cst_firstname', 'cst_lastname',
                           'cst_marital_status', 'cst_gndr', 'cst_create_date']),
        ('crm_prd_info', ['prd_id', 'cat_id', 'prd_key', 'prd_nm', 'prd_cost', 'prd_line',
                          'prd_start_dt', 'prd_end_dt']),
        ('crm_sales_details', ['sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt',
                               'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price']),
        ('erp_cust_az12', ['cid', 'bdate', 'gen']),
        ('erp_loc_a101', ['cid', 'cntry']),
        ('erp_px_cat_g1v2', ['id', 'cat', 'subcat', 'maintenance'])
    ) AS layouts(table_name, names)
)
SELECT table_name, column_name, coalesce(row_count, 0) AS row_count,
       coalesce(row_count - found.filled, 0) AS null_count,
       found.low AS min_value, found.high AS max_value
FROM declared
LEFT JOIN figures USING (table_name, column_name)
