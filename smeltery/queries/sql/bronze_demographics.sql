-- uses: judged_lines
SELECT v[1] AS cid, try_cast(v[2] AS DATE) AS bdate, v[3] AS gen
FROM judged_lines
WHERE feed = 'erp_cust_az12' AND reason IS NULL
