-- uses: layered_locations
SELECT layer,
       regexp_replace(regexp_replace(cid, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS id_pattern,
       count(*) AS row_count, min(cid) AS example_id, bool_or(contains(cid, '-')) IS TRUE AS has_dash
FROM layered_locations
GROUP BY ALL
