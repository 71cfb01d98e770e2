-- uses: delivered_lines, feed_layouts
SELECT feed, file_name, line_text,
       list_transform(f, lambda field: nullif(field, '')) AS v,
       CASE
           WHEN len(f) <> len(kinds) THEN 'field_count'
           WHEN len(list_filter(f, lambda field, i: kinds[i] = 'text' AND length(field) > 50)) > 0
               THEN 'too_long'
           WHEN len(list_filter(f, lambda field, i: field <> '' AND NOT CASE kinds[i]
               WHEN 'text' THEN true
               WHEN 'int' THEN regexp_full_match(field, ' *[+-]?[0-9]+ *')
                   AND try_cast(field AS INTEGER) IS NOT NULL
               WHEN 'bigint' THEN regexp_full_match(field, ' *[+-]?[0-9]+ *')
                   AND try_cast(field AS BIGINT) IS NOT NULL
               WHEN 'date' THEN regexp_full_match(field, ' *\d{4}-\d\d-\d\d *')
                   AND coalesce(year(try_cast(field AS DATE)), 0) >= 1
               ELSE regexp_full_match(field, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                   AND coalesce(year(try_cast(trim(field) AS TIMESTAMP)), 0) >= 1
           END)) > 0 THEN 'bad_value'
       END AS reason
FROM delivered_lines
JOIN feed_layouts USING (feed)
