WITH RECURSIVE records AS (
    SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS number
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
), links AS (
    SELECT a.cst_id AS here, b.cst_id AS there FROM records AS a JOIN records AS b USING (number)
), reach AS (
    SELECT DISTINCT cst_id, cst_id AS reached FROM records
    UNION
    SELECT cst_id, there FROM reach JOIN links ON here = reached
)
SELECT cst_id, min(reached) AS master_id, count(*) AS cluster_size
FROM reach
GROUP BY cst_id
