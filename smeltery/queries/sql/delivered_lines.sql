SELECT feed, file_name, line_text, string_split(line_text, ',') AS f
FROM (
    SELECT feed, file_name,
           CASE WHEN ends_with(line_text, chr(13)) THEN line_text[:-2] ELSE line_text END AS line_text
    FROM feed_lines
    WHERE line_no <> 1
)
