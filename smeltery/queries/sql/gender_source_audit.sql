-- uses: silver_customers, silver_demographics
SELECT cst_gndr AS crm_gender, gen AS erp_gender,
       coalesce(nullif(cst_gndr, 'N/A'), gen, 'N/A') AS gender,
       concat(cst_gndr, gen) IN ('MaleFemale', 'FemaleMale') AS is_conflict,
       count(*) AS pair_count
FROM silver_customers
LEFT JOIN silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
GROUP BY ALL
