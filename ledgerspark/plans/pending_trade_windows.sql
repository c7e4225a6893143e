WITH trade_env AS (
    SELECT *, TRY_CAST(json_extract(body, '$.success') AS BOOLEAN) AS success,
           json_extract_string(body, '$.message') AS message,
           CAST(json_array_length(json_extract(body, '$.data.list')) AS INTEGER) AS n_records
    FROM trade_payloads
),
trade_winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY start_month, end_month, direction ORDER BY fetched_at DESC, request_id DESC) AS rn
        FROM trade_env WHERE ok AND body IS NOT NULL AND success
    ) WHERE rn = 1
),
trade_records AS (
    SELECT w.request_id, CAST(i AS INTEGER) AS record_no, w.start_month, w.end_month, w.direction, w.fetched_at,
           json_extract(w.body, '$.data.list[' || (i - 1) || ']') AS r
    FROM trade_winners w, range(1, 1 + coalesce(w.n_records, 0)) AS t(i)
),
trade_history AS (
    SELECT request_id, record_no, start_month, end_month, direction,
           TRY_CAST(trim(json_extract_string(r, '$.coAno')) AS INTEGER) AS year,
           TRY_CAST(trim(json_extract_string(r, '$.coMes')) AS INTEGER) AS month,
           TRY_CAST(trim(json_extract_string(r, '$.vlFob')) AS DOUBLE) AS fob_usd,
           TRY_CAST(trim(json_extract_string(r, '$.kgLiquido')) AS DOUBLE) AS net_kg,
           TRY_CAST(trim(json_extract_string(r, '$.qtEstat')) AS DOUBLE) AS stat_qty,
           json_extract_string(r, '$.noPaisen') AS noPaisen, json_extract_string(r, '$.noBlocoen') AS noBlocoen, json_extract_string(r, '$.noUf') AS noUf, json_extract_string(r, '$.noVia') AS noVia, json_extract_string(r, '$.noUrf') AS noUrf, json_extract_string(r, '$.coNcm') AS coNcm, json_extract_string(r, '$.noNcmen') AS noNcmen, json_extract_string(r, '$.coSh6') AS coSh6, json_extract_string(r, '$.noSh6en') AS noSh6en, json_extract_string(r, '$.coSh4') AS coSh4, json_extract_string(r, '$.noSh4en') AS noSh4en, json_extract_string(r, '$.coSh2') AS coSh2, json_extract_string(r, '$.noSh2en') AS noSh2en, json_extract_string(r, '$.coNcmSecrom') AS coNcmSecrom, json_extract_string(r, '$.noSecen') AS noSecen, json_extract_string(r, '$.coBecN1') AS coBecN1, json_extract_string(r, '$.noBecN1en') AS noBecN1en, json_extract_string(r, '$.coBecN2') AS coBecN2, json_extract_string(r, '$.noBecN2en') AS noBecN2en, json_extract_string(r, '$.coBecN3') AS coBecN3, json_extract_string(r, '$.noBecN3en') AS noBecN3en, json_extract_string(r, '$.coCuciSec') AS coCuciSec, json_extract_string(r, '$.noCuciSecen') AS noCuciSecen, json_extract_string(r, '$.coCuciDiv') AS coCuciDiv, json_extract_string(r, '$.noCuciDiven') AS noCuciDiven, json_extract_string(r, '$.coCuciGrp') AS coCuciGrp, json_extract_string(r, '$.noCuciGrpen') AS noCuciGrpen, json_extract_string(r, '$.coCuciSgrp') AS coCuciSgrp, json_extract_string(r, '$.noCuciSgrpen') AS noCuciSgrpen, json_extract_string(r, '$.coCuciItem') AS coCuciItem, json_extract_string(r, '$.noCuciItemen') AS noCuciItemen, json_extract_string(r, '$.coIsicSec') AS coIsicSec, json_extract_string(r, '$.noIsicSecen') AS noIsicSecen, json_extract_string(r, '$.coIsicDiv') AS coIsicDiv, json_extract_string(r, '$.noIsicDiven') AS noIsicDiven, json_extract_string(r, '$.coIsicGrp') AS coIsicGrp, json_extract_string(r, '$.noIsicGrpen') AS noIsicGrpen, json_extract_string(r, '$.coIsicCla') AS coIsicCla, json_extract_string(r, '$.noIsicClaen') AS noIsicClaen,
           fetched_at
    FROM trade_records
),
trade_chosen AS (
    SELECT direction, year(m) AS year, month(m) AS month, arg_max(request_id, (fetched_at, request_id)) AS request_id
    FROM (SELECT direction, fetched_at, request_id, unnest(range(strptime(start_month, '%Y%m'), strptime(end_month, '%Y%m') + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m
          FROM trade_winners)
    GROUP BY direction, year(m), month(m)
),
trade_kept AS (SELECT h.* FROM trade_history h JOIN trade_chosen c USING (direction, year, month, request_id))
, windows AS (
    SELECT strftime(make_date(2019, 1, 1) + to_months(CAST(i * 3 AS INTEGER)), '%Y%m') AS start_month,
           strftime(least(make_date(2019, 1, 1) + to_months(CAST(i * 3 + 2 AS INTEGER)), DATE '2024-12-01'), '%Y%m') AS end_month
    FROM range(0, 24) AS t(i)
),
plan AS (SELECT w.*, d.direction FROM windows w, (VALUES (1), (2)) AS d(direction))
SELECT p.start_month, p.end_month, p.direction FROM plan p
WHERE NOT EXISTS (
    SELECT 1 FROM trade_env e WHERE e.ok AND e.success AND e.start_month = p.start_month
      AND e.end_month = p.end_month AND e.direction = p.direction)
