-- uses: dim_products
SELECT product_key, product_number,
       if(is_classified, dense_rank() OVER (
           PARTITION BY is_classified
           ORDER BY category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST
       ), NULL) AS subcategory_key,
       subcategory, maintenance,
       if(category IS NULL, NULL, dense_rank() OVER (ORDER BY category NULLS LAST)) AS category_key,
       category
FROM (
    SELECT *, coalesce(category, subcategory, maintenance) IS NOT NULL AS is_classified
    FROM dim_products
)
