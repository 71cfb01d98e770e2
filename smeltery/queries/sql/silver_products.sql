-- uses: load_clock
SELECT prd_id,
       translate(prd_key[:5], '-', '_') AS cat_id,
       prd_key[7:] AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       coalesce(
           MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}
               [upper(trim(prd_line, ' '))],
           'n/a') AS prd_line,
       prd_start_dt::DATE AS prd_start_dt,
       next_start::DATE - 1 AS prd_end_dt,
       (FROM load_clock) AS dwh_create_date
FROM (
    SELECT *, lead(prd_start_dt) OVER history AS next_start
    FROM crm_prd_info
    WINDOW history AS (
        PARTITION BY upper(rtrim(prd_key, ' '))
        ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
                 prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST)
)
