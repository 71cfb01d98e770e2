-- uses: feed_layouts, load_clock
SELECT feed AS table_name, load_order, rows_read, rows_written,
       if(rows_written > 0, (FROM load_clock), NULL) AS load_time, 'loaded' AS status
FROM (
    SELECT 'crm_cust_info', count(*), count(DISTINCT cst_id) FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', count(*), count(*) FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', count(*), count(*) FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', count(*), count(*) FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', count(*), count(*) FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', count(*), count(*) FROM erp_px_cat_g1v2
) AS counts(feed, rows_read, rows_written)
JOIN feed_layouts USING (feed)
