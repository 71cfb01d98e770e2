-- uses: judged_lines
SELECT v[1] AS id, v[2] AS cat, v[3] AS subcat, v[4] AS maintenance
FROM judged_lines
WHERE feed = 'erp_px_cat_g1v2' AND reason IS NULL
