-- uses: load_silver
SELECT table_name,
       CASE WHEN NOT resumed THEN 'loaded' WHEN load_order = 3 THEN 'failed' ELSE 'not_run' END
           AS status_at_stop,
       rows_written AS rows_at_stop,
       if(resumed, load_time - INTERVAL 1 DAY, load_time) AS load_time_at_stop,
       resumed, rows_written AS final_rows, load_time AS final_load_time
FROM (
    SELECT *, load_order >= 3 AND EXISTS (
        FROM (SELECT unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS n FROM crm_sales_details)
        WHERE length(n::VARCHAR) = 8 AND (n < 0 OR try_strptime(n::VARCHAR, '%Y%m%d') IS NULL)
    ) AS resumed
    FROM load_silver
)
