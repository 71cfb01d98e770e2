-- uses: flat_sales
SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
       count(*) FILTER (shipping_date > due_date) AS late_lines,
       count(*) FILTER (shipping_date > due_date) / count(*) AS late_share,
       avg(shipping_date - order_date) AS mean_days,
       list_sort(list(shipping_date - order_date))[(count(*) * 9 + 9) // 10]::INTEGER AS p90_days
FROM flat_sales
WHERE shipping_date >= order_date AND due_date >= order_date
GROUP BY country, order_month
