-- uses: single_valued_star
WITH sold AS (
    SELECT year(order_date) AS y, product_key, category, sum(sales_amount) AS amount,
           sum(quantity) AS units
    FROM single_valued_star
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL AND sales_amount > 0 AND quantity > 0
    GROUP BY ALL
)
SELECT coalesce(now.y, prior.y + 1)::INT AS order_year,
       coalesce(now.category, prior.category) AS category,
       coalesce(sum(prior.amount), 0)::BIGINT AS prior_amount,
       coalesce(sum(now.amount), 0)::BIGINT AS total_amount,
       coalesce(sum(now.amount) FILTER (prior.y IS NULL), 0)::BIGINT AS new_amount,
       coalesce(sum(prior.amount) FILTER (now.y IS NULL), 0)::BIGINT AS lost_amount,
       sum(now.units * prior.amount / prior.units) / (prior_amount - lost_amount) AS volume_index,
       (total_amount - new_amount) / sum(now.units * prior.amount / prior.units) AS price_index
FROM sold AS now
FULL JOIN sold AS prior ON now.product_key = prior.product_key AND now.y = prior.y + 1
WHERE coalesce(now.y, prior.y + 1) IN (SELECT y FROM sold INTERSECT SELECT y + 1 FROM sold)
GROUP BY 1, 2
