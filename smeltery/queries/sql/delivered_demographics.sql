-- uses: bronze_demographics
SELECT regexp_replace(cid, '^NAS', '', 'i') AS cid,
       if(bdate <= DATE '2025-04-01', bdate, NULL) AS bdate,
       coalesce(
           MAP {'M': 'Male', 'MALE': 'Male', 'F': 'Female', 'FEMALE': 'Female'}
               [upper(trim(gen, ' '))],
           'N/A') AS gen
FROM bronze_demographics
WHERE cid IS NOT NULL
