-- uses: sales_verdicts
SELECT * EXCLUDE (raw_amount, amount_fault, price_fault)
FROM sales_verdicts
WHERE reason IS NOT NULL
