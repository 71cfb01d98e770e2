-- uses: bronze_customers
SELECT customer_id, row_number() OVER (ORDER BY is_new, customer_id) AS customer_key, is_new,
       row_number() OVER (ORDER BY customer_id) AS rebuilt_key
FROM (
    SELECT cst_id AS customer_id, bool_and(is_delivered) AS is_new
    FROM (
        SELECT cst_id, false AS is_delivered FROM crm_cust_info
        UNION ALL SELECT cst_id, true FROM bronze_customers
    )
    WHERE cst_id IS NOT NULL
    GROUP BY cst_id
)
