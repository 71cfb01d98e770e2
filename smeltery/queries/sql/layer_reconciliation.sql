-- uses: fact_sales
SELECT lines.order_month, lines.n AS bronze_lines, lines.n AS silver_lines, facts.n AS gold_lines,
       bronze_amount, silver_amount, gold_amount,
       facts.n = lines.n AND gold_amount = silver_amount AS balanced
FROM (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS n,
           coalesce(sum(raw_amount), 0)::BIGINT AS bronze_amount,
           coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount
    FROM repaired_sales
    GROUP BY ALL
) AS lines
JOIN (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS n,
           coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount
    FROM fact_sales
    GROUP BY ALL
) AS facts ON facts.order_month IS NOT DISTINCT FROM lines.order_month
