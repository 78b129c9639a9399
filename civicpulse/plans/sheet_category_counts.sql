SELECT row_pos, cells[1] AS categoria, cells[2] AS tipologia, CAST(cells[3] AS BIGINT) AS quantita
FROM report_rows
WHERE report = 'sheet' AND len(cells) >= 3 AND regexp_full_match(cells[3], '[0-9]+')
