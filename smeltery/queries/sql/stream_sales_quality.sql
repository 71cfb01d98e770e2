-- uses: check_sales_dates, check_sales_measures, silver_products
SELECT check_name, (SELECT count(*) FROM crm_sales_details) AS lines_seen, violations,
       violations = 0 AS passed
FROM (
    SELECT 'sales_dates', count(*) FROM check_sales_dates
    UNION ALL SELECT 'sales_measures', count(*) FROM check_sales_measures
    UNION ALL SELECT 'unknown_customer', count(*)
        FROM crm_sales_details ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
    UNION ALL SELECT 'unknown_product', count(*)
        FROM crm_sales_details ANTI JOIN (FROM silver_products WHERE prd_end_dt IS NULL)
        ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
    UNION ALL SELECT 'repeated_line', count(*)
        FROM (FROM crm_sales_details EXCEPT ALL SELECT DISTINCT * FROM crm_sales_details)
) AS counts(check_name, violations)
