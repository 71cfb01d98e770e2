-- uses: load_clock
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       coalesce(MAP {'M': 'Married', 'S': 'Single'}[upper(rtrim(cst_marital_status, ' '))], 'N/A')
           AS cst_marital_status,
       coalesce(MAP {'M': 'Male', 'F': 'Female'}[upper(trim(cst_gndr, ' '))], 'N/A') AS cst_gndr,
       cst_create_date,
       (FROM load_clock) AS dwh_create_date
FROM (
    SELECT DISTINCT ON (cst_id) *
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
    ORDER BY cst_id, cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
             cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
)
