WITH rows AS (SELECT DISTINCT * FROM split_files),
sets AS (
    SELECT split_set, count(label_encoded) > 0 AS coded, count(label) > 0 AS numbered
    FROM rows GROUP BY split_set
),
labelled AS (
    SELECT rows.split_set, split, record_id, photo_id,
        CASE WHEN coded THEN label_encoded WHEN numbered THEN label
             ELSE (lower(trim(melanoma, ' \t\n\r')) = 'yes')::INT END AS positive
    FROM rows JOIN sets USING (split_set)
),
leaks AS (
    SELECT split_set, record_id FROM labelled WHERE record_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT split) > 1
)
SELECT split_set, split, NULL::BIGINT AS record_id, count(DISTINCT record_id) AS records,
    count(DISTINCT photo_id) AS photos, count(DISTINCT photo_id) FILTER (positive = 1) AS positives
FROM labelled GROUP BY split_set, split
UNION ALL
SELECT split_set, split, record_id, 1, count(DISTINCT photo_id), count(DISTINCT photo_id) FILTER (positive = 1)
FROM labelled SEMI JOIN leaks USING (split_set, record_id) GROUP BY split_set, split, record_id
