-- uses: silver_sales, dim_customers
WITH activity AS (
    SELECT cst_id, greatest(max(cst_create_date), max(ordered)) AS last_activity,
           coalesce(last_activity < DATE '2022-01-01', false) AS erased
    FROM crm_cust_info
    LEFT JOIN (SELECT sls_cust_id, max(sls_order_dt) AS ordered FROM silver_sales GROUP BY ALL)
        ON sls_cust_id = cst_id
    GROUP BY cst_id
), forgotten AS (
    SELECT upper(rtrim(cst_key, ' ')) AS number
    FROM crm_cust_info JOIN activity USING (cst_id)
    GROUP BY number
    HAVING bool_and(erased)
)
SELECT customer_id, last_activity, erased, if(erased, NULL, max(first_name)) AS first_name,
       if(erased, NULL, max(last_name)) AS last_name,
       max(birthdate) FILTER (number IS NULL) AS birthdate
FROM dim_customers
JOIN activity ON cst_id = customer_id
LEFT JOIN forgotten ON number = upper(rtrim(customer_number, ' '))
GROUP BY customer_id, last_activity, erased
