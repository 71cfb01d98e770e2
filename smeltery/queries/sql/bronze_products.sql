-- uses: judged_lines
SELECT try_cast(v[1] AS BIGINT) AS prd_id, v[2] AS prd_key, v[3] AS prd_nm,
       try_cast(v[4] AS INTEGER) AS prd_cost, v[5] AS prd_line,
       try_cast(trim(v[6]) AS TIMESTAMP) AS prd_start_dt,
       try_cast(trim(v[7]) AS TIMESTAMP) AS prd_end_dt
FROM judged_lines
WHERE feed = 'crm_prd_info' AND reason IS NULL
