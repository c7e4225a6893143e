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
SELECT item_id, path, stem, person_id, label, status, n_faces FROM enrolled
