-- uses: load_clock
SELECT translate(cid, '-', '') AS cid,
       coalesce(
           MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States', '': 'N/A'}
               [upper(trim(cntry, ' '))],
           trim(cntry, ' '),
           'N/A') AS cntry,
       (FROM load_clock) AS dwh_create_date
FROM erp_loc_a101
