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
)
SELECT upper(regexp_replace(counterparty, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS name, count(*) AS n_entries, count(DISTINCT path) AS n_workbooks,
       sum(actual_amount) AS actual_total, sum(planned_amount) AS planned_total
FROM ledger WHERE counterparty IS NOT NULL AND regexp_replace(counterparty, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') <> ''
GROUP BY upper(regexp_replace(counterparty, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
