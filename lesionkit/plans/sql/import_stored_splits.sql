-- Rows of stored splits whose file is found by path, root name, name or stem.
WITH rows AS (SELECT DISTINCT * FROM split_files),
sets AS (
    SELECT split_set, count(label_encoded) > 0 AS coded, count(label) > 0 AS numbered, count(melanoma) > 0 AS typed,
        count(image_path) > 0 AS image, count(abs_path) > 0 AS abs
    FROM rows GROUP BY split_set
),
settled AS (
    SELECT rows.split_set, split, photo_id, record_id,
        CASE WHEN coded THEN label_encoded WHEN numbered THEN label
             WHEN typed THEN coalesce(lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13))) = 'yes', false)::INT END AS label,
        CASE WHEN image THEN image_path WHEN abs THEN abs_path ELSE path END AS stored
    FROM rows JOIN sets USING (split_set)
),
named AS (SELECT *, nullif(regexp_extract(stored, '[^/\\]*$'), '') AS name FROM settled WHERE label IS NOT NULL),
files AS (SELECT path, name_lc, stem_lc FROM (FILE_CATALOG)),
names AS (SELECT name_lc, min(path) AS path FROM files GROUP BY name_lc),
stems AS (SELECT stem_lc, min(path) AS path FROM files GROUP BY stem_lc)
SELECT split_set, split, photo_id, record_id, label, coalesce(a.path, b.path, c.path, d.path) AS image_path,
    CASE WHEN a.path IS NOT NULL THEN 1 WHEN b.path IS NOT NULL THEN 2 WHEN c.path IS NOT NULL THEN 3 ELSE 4 END AS tier
FROM named
LEFT JOIN files a ON a.path = stored AND name IS NOT NULL
LEFT JOIN files b ON b.path = '/store/lesion_photos/' || name
LEFT JOIN names c ON c.name_lc = lower(name)
LEFT JOIN stems d ON d.stem_lc = regexp_replace(lower(name), '\.[^.]*$', '')
WHERE coalesce(a.path, b.path, c.path, d.path) IS NOT NULL
