-- uses: silver_categories, delivered_categories
SELECT * EXCLUDE (dwh_create_date), false AS delivered
FROM silver_categories AS earlier
ANTI JOIN delivered_categories AS later
    ON upper(rtrim(earlier.id, ' ')) = upper(rtrim(later.id, ' '))
UNION ALL
SELECT *, true FROM delivered_categories
