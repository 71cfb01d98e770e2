-- uses: judged_lines
SELECT feed, file_name, line_text, len(v)::INTEGER AS field_count, reason
FROM judged_lines
WHERE reason IS NOT NULL
