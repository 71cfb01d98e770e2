-- uses: silver_customers, delivered_customers
WITH stored AS (
    SELECT * EXCLUDE (dwh_create_date) FROM silver_customers
), actions AS (
    SELECT coalesce(old.cst_id, new.cst_id) AS cst_id,
           CASE WHEN old.cst_id IS NULL THEN 'inserted'
                WHEN new.cst_id IS NULL THEN 'kept'
                WHEN coalesce(new.cst_create_date, DATE '-infinity') < old.cst_create_date THEN 'stale'
                WHEN new IS NOT DISTINCT FROM old THEN 'unchanged'
                ELSE 'updated' END AS merge_action
    FROM stored AS old
    FULL JOIN delivered_customers AS new ON new.cst_id = old.cst_id
)
FROM delivered_customers JOIN actions USING (cst_id) WHERE merge_action IN ('inserted', 'updated')
UNION ALL
FROM stored JOIN actions USING (cst_id) WHERE merge_action NOT IN ('inserted', 'updated')
