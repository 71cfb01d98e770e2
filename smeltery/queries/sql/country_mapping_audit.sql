-- uses: layered_locations
SELECT *, row_number() OVER (PARTITION BY layer ORDER BY new_country, old_country NULLS FIRST)
           AS sort_order
FROM (
    SELECT layer, cntry AS old_country,
           coalesce(
               MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States', '': 'N/A'}
                   [upper(trim(cntry, ' '))],
               trim(cntry, ' '),
               'N/A') AS new_country,
           count(*) AS row_count
    FROM layered_locations
    GROUP BY ALL
)
