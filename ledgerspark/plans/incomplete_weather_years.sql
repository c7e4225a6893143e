WITH weather_meta_raw AS (
    SELECT member, fetched_at, max(CASE WHEN k = 'REGIAO' THEN v END) AS region, max(CASE WHEN k = 'UF' THEN v END) AS state, max(CASE WHEN k = 'ESTACAO' THEN v END) AS station_name, max(CASE WHEN k = 'CODIGO (WMO)' THEN v END) AS station_code, max(CASE WHEN k = 'LATITUDE' THEN v END) AS latitude, max(CASE WHEN k = 'LONGITUDE' THEN v END) AS longitude, max(CASE WHEN k = 'ALTITUDE' THEN v END) AS altitude, max(CASE WHEN k = 'DATA DE FUNDACAO' THEN v END) AS founded
    FROM (SELECT member, fetched_at, split_part(line, ':;', 1) AS k, regexp_extract(line, '^[^;]*:;(.*)$', 1) AS v
          FROM weather_lines WHERE line_no BETWEEN 1 AND 8)
    GROUP BY member, fetched_at
),
weather_meta AS (
    SELECT member, fetched_at, region, state, station_name, station_code,
           CASE WHEN trim(latitude) = '' THEN NULL ELSE TRY_CAST(replace(trim(latitude), ',', '.') AS DOUBLE) END AS latitude, CASE WHEN trim(longitude) = '' THEN NULL ELSE TRY_CAST(replace(trim(longitude), ',', '.') AS DOUBLE) END AS longitude, CASE WHEN trim(altitude) = '' THEN NULL ELSE TRY_CAST(replace(trim(altitude), ',', '.') AS DOUBLE) END AS altitude,
           CAST(coalesce(try_strptime(trim(founded), '%Y-%m-%d'), try_strptime(trim(founded), '%y/%m/%d')) AS DATE) AS founded
    FROM weather_meta_raw
),
weather_rows AS (
    SELECT member, fetched_at, string_split(line, ';') AS p FROM weather_lines WHERE line_no >= 10
),
weather_typed AS (
    SELECT m.station_code,
           CAST(CAST(coalesce(try_strptime(trim(r.p[1]), '%Y-%m-%d'), try_strptime(trim(r.p[1]), '%Y/%m/%d')) AS DATE) AS TIMESTAMP)
             + to_hours(CAST(TRY_CAST(regexp_extract(trim(r.p[2]), '^(\d{1,2})', 1) AS INTEGER) AS BIGINT)) AS obs_time,
           m.region, m.state, m.station_name, m.latitude, m.longitude, m.altitude, m.founded,
           CASE WHEN trim(r.p[3]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[3]), ',', '.') AS DOUBLE) END AS precip_mm, CASE WHEN trim(r.p[4]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[4]), ',', '.') AS DOUBLE) END AS pressure_mb, CASE WHEN trim(r.p[5]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[5]), ',', '.') AS DOUBLE) END AS pressure_max_mb, CASE WHEN trim(r.p[6]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[6]), ',', '.') AS DOUBLE) END AS pressure_min_mb, CASE WHEN trim(r.p[7]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[7]), ',', '.') AS DOUBLE) END AS radiation_kjm2, CASE WHEN trim(r.p[8]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[8]), ',', '.') AS DOUBLE) END AS temp_c, CASE WHEN trim(r.p[9]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[9]), ',', '.') AS DOUBLE) END AS dew_point_c, CASE WHEN trim(r.p[10]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[10]), ',', '.') AS DOUBLE) END AS temp_max_c, CASE WHEN trim(r.p[11]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[11]), ',', '.') AS DOUBLE) END AS temp_min_c, CASE WHEN trim(r.p[12]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[12]), ',', '.') AS DOUBLE) END AS dew_max_c, CASE WHEN trim(r.p[13]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[13]), ',', '.') AS DOUBLE) END AS dew_min_c, CASE WHEN trim(r.p[14]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[14]), ',', '.') AS DOUBLE) END AS humidity_max_pct, CASE WHEN trim(r.p[15]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[15]), ',', '.') AS DOUBLE) END AS humidity_min_pct, CASE WHEN trim(r.p[16]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[16]), ',', '.') AS DOUBLE) END AS humidity_pct, CASE WHEN trim(r.p[17]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[17]), ',', '.') AS DOUBLE) END AS wind_dir_deg, CASE WHEN trim(r.p[18]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[18]), ',', '.') AS DOUBLE) END AS wind_gust_ms, CASE WHEN trim(r.p[19]) = '' THEN NULL ELSE TRY_CAST(replace(trim(r.p[19]), ',', '.') AS DOUBLE) END AS wind_speed_ms,
           r.fetched_at
    FROM weather_rows r JOIN weather_meta m ON r.member = m.member AND r.fetched_at = m.fetched_at
),
hourly AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY station_code, obs_time ORDER BY fetched_at DESC) AS rn
        FROM weather_typed WHERE obs_time IS NOT NULL
    ) WHERE rn = 1
)
SELECT station_code, CAST(year(obs_time) AS INTEGER) AS year FROM hourly
GROUP BY station_code, year(obs_time)
HAVING year(obs_time) = 2024 OR max(month(obs_time)) < 12
