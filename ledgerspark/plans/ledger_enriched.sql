WITH ledger_rows AS (
    SELECT DISTINCT ON (path, sheet_no, row_no) path, sheet, sheet_no, row_no, cells
    FROM cashbook_cells
    WHERE regexp_full_match(sheet, 'Fluxo_de_Caixa[0-9]{4}')
),
ledger_layout AS (
    SELECT path, sheet, max(CASE WHEN cells[28] = 'Realizado' THEN 1 ELSE 0 END) AS ao
    FROM ledger_rows WHERE row_no = 2 GROUP BY path, sheet
),
ledger_blocks AS (
    SELECT r.path, r.sheet, r.row_no, m.m AS month, CAST(right(r.sheet, 4) AS INTEGER) AS yr,
           TRY_CAST(trim(r.cells[1]) AS BIGINT) AS account_id, r.cells[2] AS account_desc, r.cells[3] AS counterparty,
           CASE WHEN coalesce(l.ao, 0) = 1 THEN NULL ELSE r.cells[4 + 4 * (m.m - 1)] END AS dt_prev,
           CASE WHEN coalesce(l.ao, 0) = 1 THEN NULL ELSE r.cells[5 + 4 * (m.m - 1)] END AS vl_prev,
           CASE WHEN coalesce(l.ao, 0) = 1 THEN r.cells[4 + 2 * (m.m - 1)] ELSE r.cells[6 + 4 * (m.m - 1)] END AS dt_real,
           CASE WHEN coalesce(l.ao, 0) = 1 THEN r.cells[5 + 2 * (m.m - 1)] ELSE r.cells[7 + 4 * (m.m - 1)] END AS vl_real
    FROM ledger_rows r
    LEFT JOIN ledger_layout l ON r.path = l.path AND r.sheet = l.sheet
    CROSS JOIN range(1, 13) AS m(m)
    WHERE r.row_no >= 3 AND r.cells[1] IS NOT NULL AND trim(r.cells[1]) <> ''
),
ledger_typed AS (
    SELECT path, sheet, row_no, make_date(yr, month, 1) AS period, account_id, account_desc, counterparty,
           CAST(coalesce(try_strptime(trim(dt_prev), '%Y-%m-%d'), try_strptime(trim(dt_prev), '%d/%m/%Y')) AS DATE) AS planned_date,
           nullif(CASE WHEN trim(vl_prev) = '' OR vl_prev IN ('NA', '∑') THEN NULL ELSE TRY_CAST(trim(vl_prev) AS DECIMAL(18,2)) END, 0) AS planned_amount,
           CASE WHEN dt_real IS NULL OR trim(dt_real) = '' THEN make_date(yr, month, 1) ELSE CAST(coalesce(try_strptime(trim(dt_real), '%Y-%m-%d'), try_strptime(trim(dt_real), '%d/%m/%Y')) AS DATE) END AS actual_date,
           nullif(CASE WHEN trim(vl_real) = '' OR vl_real IN ('NA', '∑') THEN NULL ELSE TRY_CAST(trim(vl_real) AS DECIMAL(18,2)) END, 0) AS actual_amount,
           (dt_real IS NULL OR trim(dt_real) = '') AS actual_date_imputed
    FROM ledger_blocks
),
ledger AS (
    SELECT path, sheet, row_no, period, account_id, account_desc, counterparty, planned_date, planned_amount,
           actual_date, actual_amount,
           CASE WHEN planned_amount IS NULL THEN NULL
                ELSE CAST(coalesce(actual_amount, 0) AS DOUBLE) / CAST(planned_amount AS DOUBLE) END AS attainment,
           CAST(date_diff('day', planned_date, actual_date) AS INTEGER) AS slip_days,
           actual_date_imputed
    FROM ledger_typed
    WHERE planned_amount IS NOT NULL OR actual_amount IS NOT NULL
),
chart_cells AS (
    SELECT path, list_transform(cells, lambda x: CASE WHEN trim(x) = '' OR x = 'NA' THEN NULL ELSE x END) AS c
    FROM (SELECT DISTINCT ON (path, sheet_no, row_no) path, cells FROM cashbook_cells
          WHERE sheet = 'Plano_Contas' AND row_no >= 3)
),
accounts AS (
    SELECT path, TRY_CAST(trim(c[1]) AS BIGINT) AS account_id, TRY_CAST(trim(c[2]) AS BIGINT) AS group_id,
           TRY_CAST(trim(c[3]) AS BIGINT) AS sub_id, TRY_CAST(trim(c[4]) AS BIGINT) AS category_id,
           c[5] AS account_desc, c[6] AS label
    FROM chart_cells WHERE TRY_CAST(trim(c[1]) AS BIGINT) IS NOT NULL
),
chart_groups AS (
    SELECT path, TRY_CAST(trim(c[8]) AS BIGINT) AS group_id, c[9] AS group_desc, c[10] AS type_id
    FROM chart_cells WHERE c[9] IS NOT NULL
),
chart_categories AS (
    SELECT path, TRY_CAST(trim(c[12]) AS BIGINT) AS category_id, c[13] AS category_desc
    FROM chart_cells WHERE TRY_CAST(trim(c[12]) AS BIGINT) IS NOT NULL
),
chart_types AS (
    SELECT path, c[19] AS type_id, c[20] AS type_desc FROM chart_cells WHERE c[19] IS NOT NULL
),
chart AS (
    SELECT a.path, a.account_id, a.group_id, a.sub_id, a.category_id, a.account_desc, a.label,
           g.group_desc, g.type_id, t.type_desc, k.category_desc
    FROM accounts a
    JOIN chart_groups g ON a.path = g.path AND a.group_id = g.group_id
    JOIN chart_categories k ON a.path = k.path AND a.category_id = k.category_id
    JOIN chart_types t ON g.path = t.path AND g.type_id = t.type_id
),
company_cells AS (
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
),
enriched AS (
    SELECT l.path, l.sheet, l.row_no, l.period, l.account_id, ch.account_desc, ch.group_id, ch.group_desc,
           ch.category_id, ch.category_desc, ch.type_id, l.counterparty, co.company_id, co.tax_id, co.sector_name,
           co.emails, l.planned_amount, l.actual_amount, l.actual_date,
           CASE WHEN ch.type_id = 'E' THEN l.actual_amount END AS income,
           CASE WHEN ch.type_id IN ('S', 'V', 'I') THEN l.actual_amount END AS expense,
           CAST(coalesce(ch.type_id = 'E', false) AS INTEGER) AS flag_e,
           CAST(coalesce(ch.type_id = 'S', false) AS INTEGER) AS flag_s,
           CAST(coalesce(ch.type_id = 'V', false) AS INTEGER) AS flag_v,
           CAST(coalesce(ch.type_id = 'I', false) AS INTEGER) AS flag_i,
           CAST(coalesce(ch.type_id = 'T', false) AS INTEGER) AS flag_t
    FROM ledger l
    JOIN chart ch ON l.path = ch.path AND l.account_id = ch.account_id
    LEFT JOIN companies co ON l.path = co.path AND lower(l.counterparty) = lower(co.trade_name)
)
SELECT * FROM enriched
