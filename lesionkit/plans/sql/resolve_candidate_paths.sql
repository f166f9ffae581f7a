-- First existing of the 14 candidate locations per current photo.
WITH m AS (LATEST_MANIFEST),
t AS (SELECT photo_id, trim(folder, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS f, trim(file_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS n FROM m),
c AS (
  SELECT photo_id, pos, cand FROM (
    SELECT photo_id, unnest(generate_series(1, 14)) AS pos,
      unnest([
        CASE WHEN coalesce(f, '') <> '' AND coalesce(n, '') <> '' THEN '/store/lesion_photos/' || f || '/' || n END,
        CASE WHEN coalesce(n, '') <> '' THEN '/store/lesion_photos/' || n END,
        CASE WHEN coalesce(f, '') <> '' AND coalesce(n, '') <> '' THEN '/store/lesion_photos/images/' || f || '/' || n END,
        CASE WHEN coalesce(n, '') <> '' THEN '/store/lesion_photos/images/' || n END,
        CASE WHEN coalesce(f, '') <> '' AND coalesce(n, '') <> '' THEN '/store/lesion_photos/image/' || f || '/' || n END,
        CASE WHEN coalesce(n, '') <> '' THEN '/store/lesion_photos/image/' || n END,
        CASE WHEN coalesce(f, '') <> '' AND coalesce(n, '') <> '' THEN '/store/lesion_photos/img/' || f || '/' || n END,
        CASE WHEN coalesce(n, '') <> '' THEN '/store/lesion_photos/img/' || n END,
        CASE WHEN coalesce(f, '') <> '' AND coalesce(n, '') <> '' THEN '/store/lesion_photos/imgs/' || f || '/' || n END,
        CASE WHEN coalesce(n, '') <> '' THEN '/store/lesion_photos/imgs/' || n END,
        CASE WHEN coalesce(f, '') <> '' AND coalesce(n, '') <> '' THEN '/store/lesion_photos/release/' || f || '/' || n END,
        CASE WHEN coalesce(n, '') <> '' THEN '/store/lesion_photos/release/' || n END,
        CASE WHEN coalesce(f, '') <> '' AND coalesce(n, '') <> '' THEN '/store/lesion_photos/data/' || f || '/' || n END,
        CASE WHEN coalesce(n, '') <> '' THEN '/store/lesion_photos/data/' || n END
      ]) AS cand
    FROM t
  ) WHERE cand IS NOT NULL
),
hit AS (
  SELECT c.photo_id, arg_min(c.cand, c.pos) AS image_path, min(c.pos) AS candidate
  FROM c JOIN file_listing l ON l.path = c.cand GROUP BY c.photo_id
)
SELECT m.photo_id, hit.image_path, CAST(hit.candidate AS INTEGER) AS candidate FROM m LEFT JOIN hit USING (photo_id)
