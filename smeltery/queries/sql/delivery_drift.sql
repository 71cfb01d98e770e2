-- uses: bronze_customers, bronze_products, bronze_sales
-- uses: bronze_demographics, bronze_locations, bronze_categories
WITH earlier(table_name, stored_rows, column_name, filled) AS (
    SELECT 'crm_cust_info', * FROM (UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(*)) FROM crm_cust_info
    ) ON COLUMNS(* EXCLUDE (total)))
    UNION ALL
    SELECT 'crm_prd_info', * FROM (UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(*)) FROM crm_prd_info
    ) ON COLUMNS(* EXCLUDE (total)))
    UNION ALL
    SELECT 'crm_sales_details', * FROM (UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(*)) FROM crm_sales_details
    ) ON COLUMNS(* EXCLUDE (total)))
    UNION ALL
    SELECT 'erp_cust_az12', * FROM (UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(*)) FROM erp_cust_az12
    ) ON COLUMNS(* EXCLUDE (total)))
    UNION ALL
    SELECT 'erp_loc_a101', * FROM (UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(*)) FROM erp_loc_a101
    ) ON COLUMNS(* EXCLUDE (total)))
    UNION ALL
    SELECT 'erp_px_cat_g1v2', * FROM (UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(*)) FROM erp_px_cat_g1v2
    ) ON COLUMNS(* EXCLUDE (total)))
), later(table_name, delivered_rows, column_name, filled) AS (
    SELECT 'crm_cust_info', * FROM (UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(*)) FROM bronze_customers
    ) ON COLUMNS(* EXCLUDE (total)))
    UNION ALL
    SELECT 'crm_prd_info', * FROM (UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(*)) FROM bronze_products
    ) ON COLUMNS(* EXCLUDE (total)))
    UNION ALL
    SELECT 'crm_sales_details', * FROM (UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(*)) FROM bronze_sales
    ) ON COLUMNS(* EXCLUDE (total)))
    UNION ALL
    SELECT 'erp_cust_az12', * FROM (UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(*)) FROM bronze_demographics
    ) ON COLUMNS(* EXCLUDE (total)))
    UNION ALL
    SELECT 'erp_loc_a101', * FROM (UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(*)) FROM bronze_locations
    ) ON COLUMNS(* EXCLUDE (total)))
    UNION ALL
    SELECT 'erp_px_cat_g1v2', * FROM (UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(*)) FROM bronze_categories
    ) ON COLUMNS(* EXCLUDE (total)))
), compared AS (
    SELECT table_name, column_name,
           stored_rows, stored_rows - earlier.filled AS stored_nulls,
           delivered_rows, delivered_rows - later.filled AS delivered_nulls,
           delivered_nulls / nullif(delivered_rows, 0) - stored_nulls / nullif(stored_rows, 0)
               AS shift,
           (stored_nulls + delivered_nulls) / nullif(stored_rows + delivered_rows, 0) AS pooled,
           1 / nullif(stored_rows, 0) + 1 / nullif(delivered_rows, 0) AS weight
    FROM earlier
    JOIN later USING (table_name, column_name)
)
SELECT * EXCLUDE (shift, pooled, weight),
       shift / nullif(sqrt(pooled * (1 - pooled) * weight), 0) AS z_score,
       coalesce(abs(z_score) >= 5 AND abs(shift) >= 0.01, false) AS has_drifted
FROM compared
