WITH rows AS (
    SELECT DISTINCT ON (path, sheet_no, row_no) path, sheet, sheet_no, row_no, cells
    FROM cashbook_cells
    WHERE regexp_full_match(sheet, 'Fluxo_de_Caixa[0-9]{4}')
)
SELECT path, sheet, CAST(right(sheet, 4) AS INTEGER) AS year,
       coalesce(max(CASE WHEN row_no = 2 THEN cells[28] = 'Realizado' END), false) AS actual_only,
       CASE WHEN coalesce(max(CASE WHEN row_no = 2 THEN cells[28] = 'Realizado' END), false) THEN 27 ELSE 51 END AS n_columns,
       CAST(count(DISTINCT CASE WHEN row_no >= 3 AND cells[1] IS NOT NULL AND trim(cells[1]) <> '' THEN row_no END) AS BIGINT) AS n_rows
FROM rows
GROUP BY path, sheet
