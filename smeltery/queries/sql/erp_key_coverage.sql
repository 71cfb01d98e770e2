-- uses: silver_customers, silver_demographics, silver_locations
SELECT *, EXISTS (FROM silver_customers WHERE upper(rtrim(cst_key, ' ')) = upper(rtrim(cid, ' ')))
           AS is_matched
FROM (
    SELECT table_name, cid, count(*) AS row_count
    FROM (
        SELECT 'erp_cust_az12', regexp_replace(cid, '^NAS', '', 'i') FROM silver_demographics
        UNION ALL SELECT 'erp_loc_a101', cid FROM silver_locations
    ) AS ids(table_name, cid)
    GROUP BY ALL
)
