-- uses: judged_lines
SELECT layout.feed AS table_name, load_order,
       (SELECT count(DISTINCT file_name) FROM feed_lines WHERE feed = layout.feed) AS file_count,
       count(line.feed) AS data_lines,
       count(line.feed) - count(reason) AS rows_loaded,
       count(reason) AS rows_rejected,
       count(reason) > 10 AS over_default_limit
FROM feed_layouts AS layout
LEFT JOIN judged_lines AS line ON line.feed = layout.feed
GROUP BY layout.feed, load_order
