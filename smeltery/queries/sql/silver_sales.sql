-- uses: repaired_sales, load_clock
SELECT * EXCLUDE (raw_amount, amount_fault, price_fault), (FROM load_clock) AS dwh_create_date
FROM repaired_sales
