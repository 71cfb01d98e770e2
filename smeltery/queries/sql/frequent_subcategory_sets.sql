-- uses: flat_sales
WITH RECURSIVE members AS (
    SELECT DISTINCT order_number AS basket, upper(rtrim(category_id, ' ')) AS item
    FROM flat_sales
    WHERE order_number IS NOT NULL AND category_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT basket) AS baskets FROM members
), grown AS (
    SELECT basket, item AS last_item, [item] AS items, count(*) OVER (PARTITION BY item) AS n
    FROM members
    QUALIFY n >= 10 AND n * 500 >= (FROM total)
    UNION ALL
    SELECT basket, item, list_append(items, item), count(*) OVER (PARTITION BY items, item) AS shared
    FROM grown
    JOIN members USING (basket)
    WHERE item > last_item
    QUALIFY shared >= 10 AND shared * 500 >= (FROM total)
)
SELECT array_to_string(items, '|') AS item_set, len(items)::INTEGER AS set_size, n AS order_count,
       n / (FROM total) AS support
FROM (SELECT DISTINCT items, n FROM grown)
