WITH t AS (
    SELECT CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM text_lines
)
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
