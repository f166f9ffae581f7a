-- Image catalog with the latest row per path.
WITH f AS (
  SELECT path, size_bytes, modified_at, regexp_extract(path, '[^/]*$') AS name FROM file_listing
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) = 1
),
e AS (SELECT *, CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '[^.]*$')) ELSE '' END AS ext FROM f)
SELECT path, lower(name) AS name_lc, regexp_replace(lower(name), '\.[^.]*$', '') AS stem_lc, ext, size_bytes, modified_at
FROM e WHERE ext IN ('jpg', 'jpeg', 'png', 'bmp', 'tif', 'tiff')
