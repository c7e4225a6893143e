WITH fx_unique AS (SELECT DISTINCT ON (request_id) * FROM fx_payloads)
SELECT currency_code, requested_day, count(*) AS attempts, count(*) FILTER (WHERE NOT ok) AS failures,
       bool_or(ok) AS succeeded,
       arg_max(error, (fetched_at, request_id)) FILTER (WHERE NOT ok) AS last_error,
       max(fetched_at) AS last_fetched_at
FROM fx_unique GROUP BY currency_code, requested_day
