-- uses: merge_sales
SELECT sls_order_dt AS order_date,
       count(*) FILTER (is_old) AS old_lines,
       coalesce(sum(sls_sales) FILTER (is_old), 0)::BIGINT AS old_amount,
       count(*) FILTER (NOT is_old) AS new_lines,
       coalesce(sum(sls_sales) FILTER (NOT is_old), 0)::BIGINT AS new_amount,
       old_lines > 0 AND (old_lines <> new_lines OR old_amount <> new_amount) AS restated
FROM (
    SELECT true AS is_old, sls_order_dt, sls_sales FROM silver_sales
    UNION ALL SELECT false, sls_order_dt, sls_sales FROM merge_sales
)
GROUP BY sls_order_dt
