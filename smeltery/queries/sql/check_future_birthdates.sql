-- uses: silver_demographics
FROM (
    SELECT 'bronze' AS layer, cid, bdate FROM erp_cust_az12
    UNION ALL SELECT 'silver', cid, bdate FROM silver_demographics
)
WHERE bdate > (FROM load_clock)
