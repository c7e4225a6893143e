WITH company_cells AS (
    SELECT path, list_transform(cells, lambda x: CASE WHEN trim(x) = '' OR x = 'NA' THEN NULL ELSE x END) AS c
    FROM (SELECT DISTINCT ON (path, sheet_no, row_no) path, cells FROM cashbook_cells
          WHERE sheet = 'Empresas' AND row_no >= 3)
),
sector_cells AS (
    SELECT path, list_transform(cells, lambda x: CASE WHEN trim(x) = '' OR x = 'NA' THEN NULL ELSE x END) AS c
    FROM (SELECT DISTINCT ON (path, sheet_no, row_no) path, cells FROM cashbook_cells
          WHERE sheet = 'Parametros' AND row_no >= 3)
),
sectors AS (
    SELECT path, TRY_CAST(trim(c[1]) AS BIGINT) AS sector_id, c[2] AS sector_name, c[3] AS sector_desc
    FROM sector_cells WHERE TRY_CAST(trim(c[1]) AS BIGINT) IS NOT NULL
),
companies AS (
    SELECT e.path, TRY_CAST(trim(e.c[1]) AS BIGINT) AS company_id, e.c[2] AS legal_name, e.c[3] AS trade_name,
           TRY_CAST(trim(e.c[5]) AS BIGINT) AS sector_id, s.sector_name, s.sector_desc,
           CASE WHEN e.c[9] IS NULL THEN NULL ELSE left(regexp_replace(e.c[9], '[^0-9]', '', 'g'), 14) END AS tax_id,
           CASE WHEN e.c[17] IS NULL THEN NULL
                ELSE array_to_string(regexp_extract_all(e.c[17], '[\p{L}\p{Nd}_.\-]+@[\p{L}\p{Nd}_.\-]+'), ',') END AS emails,
           TRY_CAST(trim(e.c[12]) AS BIGINT) AS ddi, TRY_CAST(trim(e.c[13]) AS BIGINT) AS ddd,
           e.c[14] AS phone, e.c[28] AS status
    FROM company_cells e
    LEFT JOIN sectors s ON e.path = s.path AND TRY_CAST(trim(e.c[5]) AS BIGINT) = s.sector_id
    WHERE TRY_CAST(trim(e.c[1]) AS BIGINT) IS NOT NULL
)
SELECT path, lower(trade_name) AS name, count(*) AS n_companies, list_sort(list(company_id)) AS company_ids
FROM companies WHERE trade_name IS NOT NULL
GROUP BY path, lower(trade_name) HAVING count(*) >= 2
