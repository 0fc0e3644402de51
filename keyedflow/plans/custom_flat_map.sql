WITH t AS (
    SELECT line_id,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM text_lines
)
SELECT line_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word, 1::BIGINT AS n FROM t
