WITH t AS (
    SELECT file_name, unnest(string_split(line, ' ')) AS word FROM text_lines
), c AS (
    SELECT file_name, word, count(*)::BIGINT AS count FROM t WHERE word <> '' GROUP BY ALL
), f AS (
    SELECT word, count(*)::BIGINT AS files FROM c GROUP BY word
), s AS (
    SELECT file_name, word, count, files,
           round(count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files), 6) AS score
    FROM c JOIN f USING (word)
)
SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) <= 10
