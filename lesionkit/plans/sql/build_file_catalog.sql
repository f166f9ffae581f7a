-- Image files with lower-cased name, stem and extension.
WITH f AS (SELECT path, size_bytes, regexp_extract(path, '[^/]*$') AS name FROM file_listing),
e AS (
  SELECT *, CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '[^.]*$')) ELSE '' END AS ext FROM f
)
SELECT path, lower(name) AS name_lc, regexp_replace(lower(name), '\.[^.]*$', '') AS stem_lc, ext, size_bytes
FROM e WHERE ext IN ('jpg', 'jpeg', 'png', 'bmp', 'tif', 'tiff')
