WITH rate_rows AS (
    SELECT path, sheet, row_no, cells, list_transform(cells, lambda x: CASE WHEN trim(x) = '' OR x = 'NA' THEN NULL ELSE x END) AS c
    FROM (SELECT DISTINCT ON (path, sheet, row_no) path, sheet, row_no, cells FROM rate_cells)
),
rate_first AS (
    SELECT path, sheet, cells[4] = 'Período:' AS has_p, cells[5] AS e1, cells[7] AS g1,
           regexp_extract(cells[5], '^\s*([^\s\d-]+)\s*-\s*(\d{4})\s*$', 1) AS mn, TRY_CAST(regexp_extract(cells[5], '^\s*([^\s\d-]+)\s*-\s*(\d{4})\s*$', 2) AS INTEGER) AS y,
           regexp_matches(cells[5], '^\s*([^\s\d-]+)\s*-\s*(\d{4})\s*$') AS is_month
    FROM rate_rows WHERE row_no = 1
),
rate_period AS (
    SELECT f.path, f.sheet,
           CASE WHEN f.has_p THEN coalesce(CASE WHEN f.is_month THEN make_date(f.y, months.m, 1) END, CAST(coalesce(try_strptime(trim(f.e1), '%Y-%m-%d'), try_strptime(trim(f.e1), '%d/%m/%Y')) AS DATE)) END AS period_start,
           CASE WHEN f.has_p THEN coalesce(CASE WHEN f.is_month THEN last_day(make_date(f.y, months.m, 1)) END, CAST(coalesce(try_strptime(trim(f.g1), '%Y-%m-%d'), try_strptime(trim(f.g1), '%d/%m/%Y')) AS DATE)) END AS period_end
    FROM rate_first f LEFT JOIN (VALUES ('janeiro', 1), ('fevereiro', 2), ('março', 3), ('marco', 3), ('maro', 3), ('abril', 4), ('maio', 5), ('junho', 6), ('julho', 7), ('agosto', 8), ('setembro', 9), ('outubro', 10), ('novembro', 11), ('dezembro', 12)) AS months(name, m) ON lower(trim(f.mn)) = months.name
),
rate_header AS (SELECT path, sheet, min(row_no) AS header_row FROM rate_rows WHERE c[3] IS NOT NULL GROUP BY path, sheet),
rate_filled AS (
    SELECT *, last_value(c[1] IGNORE NULLS) OVER (PARTITION BY path, sheet ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS label
    FROM rate_rows
),
rates AS (
    SELECT f.path, f.sheet, f.row_no,
           upper(trim(split_part(regexp_replace(f.sheet, '^Taxas', ''), '-', 1))) AS borrower_type,
           CASE upper(trim(split_part(regexp_replace(f.sheet, '^Taxas', ''), '-', 1))) WHEN 'PF' THEN 1 WHEN 'PJ' THEN 2 END AS borrower_code,
           lower(trim(split_part(regexp_replace(f.sheet, '^Taxas', ''), '-', 2))) AS rate_frequency,
           p.period_start, p.period_end,
           CASE WHEN regexp_matches(f.label, '^(.*) - (.*)$') THEN regexp_extract(f.label, '^(.*) - (.*)$', 1) ELSE f.label END AS product,
           CASE WHEN regexp_matches(f.label, '^(.*) - (.*)$') THEN regexp_extract(f.label, '^(.*) - (.*)$', 2) END AS rate_basis,
           CAST(TRY_CAST(trim(f.c[2]) AS BIGINT) AS INTEGER) AS position,
           f.c[3] AS institution,
           TRY_CAST(trim(f.c[4]) AS DOUBLE) AS rate_pa,
           TRY_CAST(trim(f.c[5]) AS DOUBLE) AS rate_pm
    FROM rate_filled f
    LEFT JOIN rate_header h ON f.path = h.path AND f.sheet = h.sheet
    LEFT JOIN rate_period p ON f.path = p.path AND f.sheet = p.sheet
    WHERE f.c[3] IS NOT NULL AND f.row_no > h.header_row
)
, stats AS (SELECT borrower_type, rate_frequency, period_start, period_end, product, rate_basis, min(rate_pa) AS rate_pa_min, max(rate_pa) AS rate_pa_max, avg(rate_pa) AS rate_pa_mean, median(rate_pa) AS rate_pa_median, min(rate_pm) AS rate_pm_min, max(rate_pm) AS rate_pm_max, avg(rate_pm) AS rate_pm_mean, median(rate_pm) AS rate_pm_median FROM rates GROUP BY borrower_type, rate_frequency, period_start, period_end, product, rate_basis)
SELECT r.path, r.sheet, r.row_no, r.institution, r.product, r.rate_basis, r.rate_pa, r.rate_pm,
       s.rate_pa_min, s.rate_pa_max, s.rate_pa_mean, s.rate_pa_median, s.rate_pm_min, s.rate_pm_max, s.rate_pm_mean, s.rate_pm_median
FROM rates r JOIN stats s ON r.borrower_type IS NOT DISTINCT FROM s.borrower_type AND r.rate_frequency IS NOT DISTINCT FROM s.rate_frequency AND r.period_start IS NOT DISTINCT FROM s.period_start AND r.period_end IS NOT DISTINCT FROM s.period_end AND r.product IS NOT DISTINCT FROM s.product AND r.rate_basis IS NOT DISTINCT FROM s.rate_basis
WHERE contains(r.institution, 'S.A.')
