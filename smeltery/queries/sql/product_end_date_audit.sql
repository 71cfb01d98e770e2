SELECT CASE WHEN given IS NOT DISTINCT FROM derived THEN 'agrees'
            WHEN given IS NULL THEN 'missing'
            WHEN given < prd_start_dt::DATE THEN 'before_start'
            WHEN derived IS NULL THEN 'closes_latest'
            WHEN given < derived THEN 'gap'
            ELSE 'overlap' END AS verdict,
       count(*) AS version_count, min(prd_id) AS example_id
FROM (
    SELECT *, prd_end_dt::DATE AS given, lead(prd_start_dt::DATE) OVER history - 1 AS derived
    FROM crm_prd_info
    WINDOW history AS (
        PARTITION BY upper(rtrim(prd_key, ' '))
        ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST,
                 prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST,
                 prd_end_dt NULLS FIRST)
)
GROUP BY ALL
