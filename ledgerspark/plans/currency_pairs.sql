WITH fx_unique AS (
    SELECT DISTINCT ON (request_id) * FROM fx_payloads
),
fx_winner AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY currency_code, requested_day
                                     ORDER BY fetched_at DESC, request_id DESC) AS rn
        FROM fx_unique WHERE ok
    ) WHERE rn = 1
),
fx_history AS (
    SELECT currency_code, requested_day,
           CASE currency_code WHEN 145 THEN 'AED' WHEN 150 THEN 'AUD' WHEN 30 THEN 'BOB' WHEN 165 THEN 'CAD'
                WHEN 715 THEN 'CLP' WHEN 978 THEN 'EUR' WHEN 470 THEN 'JPY' WHEN 660 THEN 'PEN'
                WHEN 220 THEN 'USD' WHEN 745 THEN 'UYU' WHEN 998 THEN 'XAU' END AS symbol,
           CAST(try_strptime(regexp_extract(body, '<data>([^<]*)</data>', 1), '%d/%m/%Y') AS DATE) AS quote_day,
           CAST(try_strptime(regexp_extract(body, '<dataHoraCotacao>([^<]*)</dataHoraCotacao>', 1), '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS quote_time,
           TRY_CAST(regexp_extract(body, '<taxaCompra>([^<]*)</taxaCompra>', 1) AS DOUBLE) AS buy_rate,
           TRY_CAST(regexp_extract(body, '<taxaVenda>([^<]*)</taxaVenda>', 1) AS DOUBLE) AS sell_rate,
           TRY_CAST(regexp_extract(body, '<paridadeCompra>([^<]*)</paridadeCompra>', 1) AS DOUBLE) AS buy_parity,
           TRY_CAST(regexp_extract(body, '<paridadeVenda>([^<]*)</paridadeVenda>', 1) AS DOUBLE) AS sell_parity,
           TRY_CAST(regexp_extract(body, '<cotacaoBoletim>([^<]*)</cotacaoBoletim>', 1) AS BOOLEAN) AS bulletin,
           nullif(regexp_extract(body, '<tipoMoeda>([^<]*)</tipoMoeda>', 1), '') AS currency_type,
           TRY_CAST(regexp_extract(body, '<numero>([^<]*)</numero>', 1) AS BIGINT) AS bulletin_number,
           request_id
    FROM fx_winner
)
SELECT currency_code, symbol, currency_type, count(*) AS n_days, min(requested_day) AS first_day, max(requested_day) AS last_day
FROM fx_history GROUP BY currency_code, symbol, currency_type
