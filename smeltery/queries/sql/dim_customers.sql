-- uses: silver_customers, silver_demographics, silver_locations
SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST)
           AS customer_key, *
FROM (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
           coalesce(nullif(cst_gndr, 'N/A'), gen, 'N/A'), bdate, cst_create_date
    FROM silver_customers
    LEFT JOIN silver_demographics AS person
        ON upper(rtrim(person.cid, ' ')) = upper(rtrim(cst_key, ' '))
    LEFT JOIN silver_locations AS place
        ON upper(rtrim(place.cid, ' ')) = upper(rtrim(cst_key, ' '))
) AS members(customer_id, customer_number, first_name, last_name, country, marital_status, gender,
             birthdate, cst_create_date)
