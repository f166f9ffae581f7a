-- Current row per photo: the greatest exported_at.
SELECT * FROM photo_manifest QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY exported_at DESC) = 1
