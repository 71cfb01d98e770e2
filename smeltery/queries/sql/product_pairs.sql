WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS baskets
    FROM (
        SELECT DISTINCT sls_ord_num AS basket, upper(rtrim(sls_prd_key, ' ')) AS product
        FROM crm_sales_details
        WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
    )
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a
JOIN members AS b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.baskets, b.baskets
HAVING count(*) >= 3
