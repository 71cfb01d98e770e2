-- uses: dim_products
SELECT * REPLACE (row_number() OVER (ORDER BY product_key) AS product_key)
FROM dim_products
WHERE product_key IN (
    SELECT max(product_key) FROM dim_products
    WHERE product_number IS NOT NULL
    GROUP BY upper(rtrim(product_number, ' '))
)
