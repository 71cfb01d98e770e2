-- uses: traced_facts
SELECT * EXCLUDE (source_product, source_customer)
FROM traced_facts
