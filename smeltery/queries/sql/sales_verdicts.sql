-- uses: repaired_sales
SELECT *,
       CASE WHEN list_count([sls_sales, sls_quantity, sls_price]) < 3 THEN 'missing'
            WHEN least(sls_sales, sls_quantity, sls_price) <= 0 THEN 'not_positive'
            WHEN sls_sales <> sls_quantity::BIGINT * sls_price THEN 'mismatch' END AS reason
FROM repaired_sales
