-- uses: text_cells
SELECT layer, table_name, column_name, text AS text_value, count(*) AS row_count
FROM text_cells
WHERE column_name IN ('cst_firstname', 'cst_lastname', 'prd_nm', 'cat', 'subcat')
  AND regexp_matches(text, '^ | $')
GROUP BY ALL
