-- uses: silver_sales
WITH waits AS (
    SELECT sls_order_dt AS ordered, sls_ship_dt AS shipped, count(*) AS n, sum(sls_sales) AS amount
    FROM silver_sales
    WHERE sls_ship_dt >= sls_order_dt
    GROUP BY ALL
)
SELECT day,
       coalesce(sum(n) FILTER (ordered = day), 0)::BIGINT AS ordered_lines,
       coalesce(sum(n) FILTER (shipped = day), 0)::BIGINT AS shipped_lines,
       coalesce(sum(n) FILTER (shipped > day), 0)::BIGINT AS open_lines,
       coalesce(sum(amount) FILTER (shipped > day), 0)::BIGINT AS open_amount
FROM (SELECT ordered AS day FROM waits UNION SELECT shipped FROM waits)
JOIN waits ON day BETWEEN ordered AND shipped
GROUP BY day
