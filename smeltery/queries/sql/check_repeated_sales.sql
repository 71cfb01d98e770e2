WITH repeated AS (
    SELECT *, count(*) AS copies, sls_quantity * abs(sls_price) AS implied
    FROM crm_sales_details
    GROUP BY ALL
    HAVING copies > 1
)
SELECT * EXCLUDE (implied),
       if(sls_sales > 0 AND implied IS NULL, sls_sales, implied) * (copies - 1) AS surplus_amount
FROM repeated
