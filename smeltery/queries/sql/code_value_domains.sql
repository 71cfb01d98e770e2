-- uses: text_cells
SELECT layer, table_name, column_name, text AS code_value, count(*) AS row_count
FROM text_cells
WHERE column_name IN ('cst_marital_status', 'cst_gndr', 'prd_line', 'gen', 'maintenance')
GROUP BY ALL
