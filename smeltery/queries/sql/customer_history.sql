WITH dated AS (
    SELECT *, dense_rank() OVER (ORDER BY cst_id, cst_create_date) AS day_id
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
), daily AS (
    WITH crm_cust_info AS (SELECT * REPLACE (day_id AS cst_id) FROM dated)
    SELECT days.cst_id, cleansed.* EXCLUDE (cst_id),
           [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS tracked
    FROM (${silver_customers}) AS cleansed
    JOIN (SELECT DISTINCT cst_id, day_id FROM dated) AS days ON day_id = cleansed.cst_id
), changes AS (
    FROM daily
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT cst_id, (row_number() OVER in_time)::INTEGER AS version_no,
       cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       cst_create_date AS valid_from, lead(cst_create_date) OVER in_time - 1 AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY cst_id ORDER BY cst_create_date)
