-- uses: silver_locations, delivered_locations
SELECT * EXCLUDE (dwh_create_date), false AS delivered
FROM silver_locations AS earlier
ANTI JOIN delivered_locations AS later
    ON upper(rtrim(earlier.cid, ' ')) = upper(rtrim(later.cid, ' '))
UNION ALL
SELECT *, true FROM delivered_locations
