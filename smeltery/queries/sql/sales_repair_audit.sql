-- uses: sales_verdicts
SELECT amount_fault, price_fault, count(*) AS line_count,
       coalesce(sum(raw_amount), 0)::BIGINT AS raw_amount,
       coalesce(sum(sls_sales), 0)::BIGINT AS repaired_amount,
       count(reason) AS still_invalid
FROM sales_verdicts
GROUP BY ALL
