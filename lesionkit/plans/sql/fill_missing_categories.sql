-- Categorical columns of current rows with null replaced by 'missing'.
WITH m AS (LATEST_MANIFEST)
SELECT photo_id, coalesce(location, 'missing') AS location, coalesce(gender, 'missing') AS gender,
       coalesce(fitzpatrick, 'missing') AS fitzpatrick, coalesce(ethnicity, 'missing') AS ethnicity,
       coalesce(race, 'missing') AS race, coalesce(impression_1, 'missing') AS impression_1,
       coalesce(impression_2, 'missing') AS impression_2, coalesce(impression_3, 'missing') AS impression_3,
       coalesce(is_control, 'missing') AS is_control
FROM m
