-- Labelled current photos with their usable effnet_b embedding.
WITH m AS (LATEST_MANIFEST),
lab AS (
  SELECT photo_id, record_id, CASE WHEN lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('yes', '1', 'true') THEN 1
                                   WHEN lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('no', '0', 'false') THEN 0 END AS label
  FROM m
),
e AS (
  SELECT DISTINCT ON (photo_id) photo_id, embedding FROM photo_embeddings
  WHERE backbone = 'effnet_b' AND embedding IS NOT NULL
    AND NOT list_bool_or(list_transform(embedding, lambda x: CAST(x AS VARCHAR) IN ('nan', '-nan')))
)
SELECT lab.photo_id, lab.record_id, lab.label, e.embedding
FROM lab JOIN e USING (photo_id) WHERE lab.record_id IS NOT NULL AND lab.label IS NOT NULL
