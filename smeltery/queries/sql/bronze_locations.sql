-- uses: judged_lines
SELECT v[1] AS cid, v[2] AS cntry
FROM judged_lines
WHERE feed = 'erp_loc_a101' AND reason IS NULL
