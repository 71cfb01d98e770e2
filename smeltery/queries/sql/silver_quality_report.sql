-- uses: check_primary_keys, check_product_categories, check_product_costs, check_product_validity, check_sales_dates, check_sales_measures, check_future_birthdates, erp_key_coverage
WITH broken_keys AS (SELECT table_name FROM check_primary_keys WHERE layer = 'silver')
SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed
FROM (
    SELECT 'customer_id', count(*) FROM broken_keys WHERE table_name = 'crm_cust_info'
    UNION ALL SELECT 'product_id', count(*) FROM broken_keys WHERE table_name = 'crm_prd_info'
    UNION ALL SELECT 'demographics_id', count(*) FROM broken_keys WHERE table_name = 'erp_cust_az12'
    UNION ALL SELECT 'location_id', count(*) FROM broken_keys WHERE table_name = 'erp_loc_a101'
    UNION ALL SELECT 'category_id', count(*) FROM broken_keys WHERE table_name = 'erp_px_cat_g1v2'
    UNION ALL SELECT 'first_name_spaces', count(*) FROM silver_customers
        WHERE regexp_matches(cst_firstname, '^ | $')
    UNION ALL SELECT 'last_name_spaces', count(*) FROM silver_customers
        WHERE regexp_matches(cst_lastname, '^ | $')
    UNION ALL SELECT 'product_name_spaces', count(*) FROM silver_products
        WHERE regexp_matches(prd_nm, '^ | $')
    UNION ALL SELECT 'category_spaces', count(*) FROM silver_categories
        WHERE regexp_matches(cat, '^ | $') OR regexp_matches(subcat, '^ | $')
    UNION ALL SELECT 'marital_domain', count(*) FROM silver_customers
        WHERE (cst_marital_status IN ('Married', 'Single', 'N/A')) IS NOT TRUE
    UNION ALL SELECT 'gender_domain', count(*) FROM silver_customers
        WHERE (cst_gndr IN ('Male', 'Female', 'N/A')) IS NOT TRUE
    UNION ALL SELECT 'product_categories', count(*) FROM check_product_categories
    UNION ALL SELECT 'product_validity', count(*) FROM check_product_validity
    UNION ALL SELECT 'sales_dates', count(*) FROM check_sales_dates
    UNION ALL SELECT 'sales_measures', count(*) FROM check_sales_measures
    UNION ALL SELECT 'product_costs', count(*) FROM check_product_costs WHERE layer = 'silver'
    UNION ALL SELECT 'erp_customer_match', coalesce(sum(row_count), 0) FROM erp_key_coverage
        WHERE table_name = 'erp_cust_az12' AND NOT is_matched
    UNION ALL SELECT 'future_birthdates', count(*) FROM check_future_birthdates WHERE layer = 'silver'
    UNION ALL SELECT 'location_dashes', count(*) FROM silver_locations WHERE contains(cid, '-')
) AS counts(check_name, violations)
