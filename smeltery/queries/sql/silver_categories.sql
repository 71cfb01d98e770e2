-- uses: load_clock
SELECT *, (FROM load_clock) AS dwh_create_date
FROM erp_px_cat_g1v2
