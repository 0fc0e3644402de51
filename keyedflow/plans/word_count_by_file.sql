WITH t AS (
    SELECT file_name,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM text_lines
)
SELECT file_name, word, count(*)::BIGINT AS count
FROM (SELECT file_name, unnest(toks) AS word FROM t)
GROUP BY file_name, word
