SELECT column_name,
       CASE WHEN n IS NULL THEN 'missing'
            WHEN n <= 0 THEN 'not_positive'
            WHEN digits = 8 AND try_strptime(n::VARCHAR, '%Y%m%d') IS NOT NULL THEN 'valid'
            WHEN digits <= 8 AND year(try_strptime(lpad(n::VARCHAR, 8, '0'), '%d%m%Y')) >= 1000
                THEN 'day_first'
            WHEN digits <> 8 THEN 'wrong_length'
            ELSE 'impossible' END AS outcome,
       count(*) AS line_count, min(n) AS smallest, max(n) AS largest
FROM (
    SELECT *, length(n::VARCHAR) AS digits
    FROM crm_sales_details
    UNPIVOT INCLUDE NULLS (n FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
)
GROUP BY ALL
