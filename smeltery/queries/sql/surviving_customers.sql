-- uses: dim_customers
WITH counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY customer_id, country) AS countries,
           count(*) OVER (PARTITION BY customer_id, gender) AS genders,
           count(*) OVER (PARTITION BY customer_id, birthdate) AS birthdates
    FROM dim_customers
)
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, *
FROM (
    SELECT customer_id, customer_number, first_name, last_name,
           first(country ORDER BY country <> 'N/A' DESC NULLS LAST, countries DESC, country DESC)
               AS country,
           marital_status,
           first(gender ORDER BY gender <> 'N/A' DESC, genders DESC, gender DESC) AS gender,
           first(birthdate ORDER BY birthdate IS NULL, birthdates DESC, birthdate DESC) AS birthdate,
           cst_create_date
    FROM counted
    GROUP BY ALL
)
