-- uses: silver_sales, stream_sales_files
SELECT * EXCLUDE (dwh_create_date), 'stored' AS origin
FROM silver_sales
ANTI JOIN stream_sales_files USING (sls_ord_num)
UNION ALL
SELECT *, if(sls_ord_num IN (SELECT sls_ord_num FROM silver_sales), 'resent', 'new')
FROM stream_sales_files
WHERE sls_ord_num IS NOT NULL
