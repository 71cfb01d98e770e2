-- uses: flat_sales
SELECT if(birthdate <= order_date, age // 10 * 10, NULL)::INTEGER AS age_decade, gender, marital_status,
       count(*) AS line_count,
       sum(sales_amount)::BIGINT AS total_amount, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT customer_key) AS customer_count
FROM (
    SELECT *, year(order_date) - year(birthdate)
              - if(strftime(order_date, '%m%d') < strftime(birthdate, '%m%d'), 1, 0) AS age
    FROM flat_sales
)
GROUP BY ALL
