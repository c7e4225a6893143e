SELECT path, indicator, count(*) AS n_rows
FROM (SELECT DISTINCT ON (path, row_no) * FROM price_cells) r
WHERE NOT EXISTS (SELECT 1 FROM price_catalog c WHERE c.indicator = r.indicator)
GROUP BY path, indicator
