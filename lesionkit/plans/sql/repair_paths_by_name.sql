-- Tiered path repair: folder path, root name, case-insensitive name, case-insensitive stem.
WITH m AS (LATEST_MANIFEST),
cat AS (
  SELECT path, lower(regexp_extract(path, '[^/]*$')) AS name_lc FROM file_listing
  WHERE (CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.') THEN lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) ELSE '' END)
        IN ('jpg', 'jpeg', 'png', 'bmp', 'tif', 'tiff')
),
cs AS (SELECT *, regexp_replace(name_lc, '\.[^.]*$', '') AS stem_lc FROM cat),
t AS (SELECT photo_id, trim(folder, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS f, trim(file_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS n FROM m),
k AS (
  SELECT photo_id,
    CASE WHEN coalesce(f, '') <> '' AND coalesce(n, '') <> '' THEN '/store/lesion_photos/' || f || '/' || n END AS p1,
    CASE WHEN coalesce(n, '') <> '' THEN '/store/lesion_photos/' || n END AS p2,
    CASE WHEN coalesce(n, '') <> '' THEN lower(n) END AS nl,
    CASE WHEN coalesce(n, '') <> '' THEN regexp_replace(lower(n), '\.[^.]*$', '') END AS sl
  FROM t
),
byname AS (SELECT name_lc, min(path) AS p FROM cs GROUP BY name_lc),
bystem AS (SELECT stem_lc, min(path) AS p FROM cs GROUP BY stem_lc)
SELECT k.photo_id,
       coalesce(a.path, b.path, c.p, d.p) AS image_path,
       CAST(CASE WHEN a.path IS NOT NULL THEN 1 WHEN b.path IS NOT NULL THEN 2 WHEN c.p IS NOT NULL THEN 3
                 WHEN d.p IS NOT NULL THEN 4 END AS INTEGER) AS tier
FROM k LEFT JOIN cs a ON a.path = k.p1 LEFT JOIN cs b ON b.path = k.p2
       LEFT JOIN byname c ON c.name_lc = k.nl LEFT JOIN bystem d ON d.stem_lc = k.sl
