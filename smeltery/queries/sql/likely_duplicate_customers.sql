-- uses: dim_customers
WITH people AS (
    SELECT customer_id, birthdate, lower(first_name) AS given, lower(last_name) AS family
    FROM dim_customers
    WHERE first_name <> '' AND last_name <> ''
)
SELECT DISTINCT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
       if(a.given = b.given, 0, 1) AS name_distance
FROM people AS a
JOIN people AS b USING (birthdate, family)
WHERE a.customer_id < b.customer_id
  AND len(list_filter(range(length(a.given) + 1), lambda i:
      left(a.given, i) = left(b.given, i)
      AND list_has_any([a.given[i + 1:], a.given[i + 2:]], [b.given[i + 1:], b.given[i + 2:]]))) > 0
