-- uses: silver_demographics, delivered_demographics
SELECT * EXCLUDE (dwh_create_date), false AS delivered
FROM silver_demographics AS earlier
ANTI JOIN delivered_demographics AS later
    ON upper(rtrim(earlier.cid, ' ')) = upper(rtrim(later.cid, ' '))
UNION ALL
SELECT *, true FROM delivered_demographics
