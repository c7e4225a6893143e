WITH display AS (
    SELECT id, trim(regexp_replace(concat_ws(' ',
               CASE WHEN trim(suffix) <> '' THEN suffix END, CASE WHEN trim(first_name) <> '' THEN first_name END,
               CASE WHEN trim(middle_name) <> '' THEN middle_name END, CASE WHEN trim(last_name) <> '' THEN last_name END,
               CASE WHEN trim(gen_suffix) <> '' THEN gen_suffix END), '\s+', ' ', 'g')) AS display_name
    FROM people
),
names AS (SELECT id, min(display_name) AS name FROM display GROUP BY id),
gallery AS (
    SELECT item_id, path, regexp_replace(regexp_extract(path, '([^/\\]*)$', 1), '\.[^.]*$', '') AS stem,
           CAST(len(vectors) AS INTEGER) AS n_faces, vectors
    FROM face_items WHERE role = 'gallery'
),
enrolled AS (
    SELECT g.item_id, g.path, g.stem, n.id AS person_id, coalesce(n.name, g.stem) AS label,
           CASE WHEN g.n_faces = 1 THEN 'enrolled' WHEN g.n_faces = 0 THEN 'no_face' ELSE 'several_faces' END AS status,
           g.n_faces, g.vectors
    FROM gallery g LEFT JOIN names n ON TRY_CAST(trim(g.stem) AS BIGINT) = n.id
)
, probes AS (
    SELECT item_id, path, regexp_replace(regexp_extract(path, '([^/\\]*)$', 1), '\.[^.]*$', '') AS stem,
           CAST(len(vectors) AS INTEGER) AS n_faces, vectors
    FROM face_items WHERE role = 'probe'
),
faces AS (
    SELECT item_id, path, stem, n_faces, CAST(pos AS INTEGER) AS position, vectors[pos] AS v
    FROM probes, range(1, 1 + len(vectors)) AS t(pos)
),
pairs AS (
    SELECT f.item_id, f.position, e.item_id AS gallery_item_id, e.label, list_distance(f.v, e.vectors[1]) AS distance
    FROM faces f, enrolled e WHERE e.status = 'enrolled' AND list_distance(f.v, e.vectors[1]) <= 0.5
),
best AS (
    SELECT item_id, position, arg_min(label, (distance, label, gallery_item_id)) AS label, min(distance) AS distance,
           list({'label': label, 'distance': distance} ORDER BY distance, label) AS candidates
    FROM pairs GROUP BY item_id, position
)
SELECT 'gallery' AS role, item_id, CASE WHEN status = 'enrolled' THEN 1 END AS position, label AS known,
       regexp_extract(path, '([^/\\]*)$', 1) AS basename, path AS image_path, n_faces AS totfaces, 0.5 AS tolerance,
       CAST(NULL AS DOUBLE) AS distance, CAST(NULL AS DOUBLE) AS probability, status,
       CAST([] AS STRUCT(label VARCHAR, distance DOUBLE)[]) AS candidates
FROM enrolled
UNION ALL
SELECT 'probe', f.item_id, f.position, coalesce(b.label, f.stem), regexp_extract(f.path, '([^/\\]*)$', 1), f.path, f.n_faces, 0.5,
       b.distance, (1 - b.distance) * 100, CASE WHEN b.label IS NULL THEN 'unknown' ELSE 'matched' END,
       coalesce(b.candidates, [])
FROM faces f LEFT JOIN best b USING (item_id, position)
UNION ALL
SELECT 'probe', item_id, NULL, stem, regexp_extract(path, '([^/\\]*)$', 1), path, n_faces, 0.5, NULL, NULL, 'no_face', []
FROM probes WHERE n_faces = 0
