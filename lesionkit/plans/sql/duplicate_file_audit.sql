-- Image names found at two or more paths, with the smallest path.
WITH cat AS (
  SELECT path, lower(regexp_extract(path, '[^/]*$')) AS name_lc FROM file_listing
  WHERE (CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.') THEN lower(regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$')) ELSE '' END)
        IN ('jpg', 'jpeg', 'png', 'bmp', 'tif', 'tiff')
)
SELECT name_lc, count(*) AS n_paths, list(path ORDER BY path) AS paths, min(path) AS chosen
FROM cat GROUP BY name_lc HAVING count(*) >= 2
