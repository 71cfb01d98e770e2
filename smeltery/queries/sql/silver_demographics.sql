-- uses: load_clock
SELECT regexp_replace(cid, '^NAS', '', 'i') AS cid,
       if(bdate <= (FROM load_clock), bdate, NULL) AS bdate,
       coalesce(
           MAP {'M': 'Male', 'MALE': 'Male', 'F': 'Female', 'FEMALE': 'Female'}[upper(trim(gen, ' '))],
           'N/A') AS gen,
       (FROM load_clock) AS dwh_create_date
FROM erp_cust_az12
