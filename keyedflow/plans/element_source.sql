SELECT row_number() OVER (ORDER BY line_id) - 1 AS seq, line_no AS value FROM text_lines
