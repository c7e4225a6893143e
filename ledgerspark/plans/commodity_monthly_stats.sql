WITH catalog_up AS (
    SELECT *, upper(freq) AS up, translate(upper(freq), 'ÁÀÂÃÉÊÍÓÔÕÚÇ', 'AAAAEEIOOOUC') AS plain FROM price_catalog
),
catalog_major AS (
    SELECT plain, arg_max(up, (n, up)) AS freq_major
    FROM (SELECT plain, up, count(*) AS n FROM catalog_up GROUP BY plain, up) GROUP BY plain
),
catalog AS (
    SELECT c.indicator, m.freq_major AS freq, c.mercado, c.estado, c.produto, c.codProd, c.descProd, c.imposto,
           c.title_rows, c.price_columns
    FROM catalog_up c JOIN catalog_major m ON c.plain = m.plain
),
price_rows AS (
    SELECT r.path, r.indicator, r.row_no, r.cells, c.*
    FROM (SELECT DISTINCT ON (path, row_no) * FROM price_cells) r JOIN catalog c USING (indicator)
    WHERE r.row_no > c.title_rows + 1
),
price_data AS (
    SELECT indicator, path, CAST(try_strptime(trim(cells[1]), '%d/%m/%Y') AS DATE) AS price_date,
           TRY_CAST(trim(cells[1 + coalesce(nullif(list_position(price_columns, 'real'), 0), nullif(list_position(price_columns, 'valor'), 0))]) AS DOUBLE) AS price_brl,
           TRY_CAST(trim(cells[1 + nullif(list_position(price_columns, 'usd'), 0)]) AS DOUBLE) AS price_usd,
           freq, mercado, estado, produto, codProd, descProd, imposto
    FROM price_rows
),
prices AS (
    SELECT indicator, price_date, CAST(strftime(price_date, '%Y%m%d') AS BIGINT) AS date_id, price_brl, price_usd,
           freq, mercado, estado, produto, codProd, descProd, imposto, path
    FROM (SELECT *, row_number() OVER (PARTITION BY indicator, price_date ORDER BY path DESC, price_brl DESC NULLS LAST) AS rn
          FROM price_data WHERE price_date IS NOT NULL)
    WHERE rn = 1
)
SELECT indicator, CAST(date_trunc('month', price_date) AS DATE) AS month, count(price_brl) AS n_prices,
       min(price_brl) AS price_min, max(price_brl) AS price_max, avg(price_brl) AS price_mean, median(price_brl) AS price_median,
       arg_min(price_brl, price_date) FILTER (WHERE price_brl IS NOT NULL) AS first_price,
       arg_max(price_brl, price_date) FILTER (WHERE price_brl IS NOT NULL) AS last_price
FROM prices GROUP BY indicator, date_trunc('month', price_date)
