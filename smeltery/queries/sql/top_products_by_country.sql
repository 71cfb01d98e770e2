-- uses: flat_sales
SELECT country, order_year,
       row_number() OVER (PARTITION BY country, order_year ORDER BY total_amount DESC, product_key)
           ::INTEGER AS sales_rank,
       product_key, product_number, product_name, total_amount
FROM (
    SELECT country, year(order_date)::INTEGER AS order_year, product_key, product_number, product_name,
           sum(sales_amount)::BIGINT AS total_amount
    FROM flat_sales
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL AND sales_amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
