-- Category codes in code-point order of the fit vocabulary; unseen values get the vocabulary size.
WITH m AS (LATEST_MANIFEST),
c AS (SELECT photo_id, record_id,
 coalesce(location, 'missing') AS location, coalesce(gender, 'missing') AS gender, coalesce(fitzpatrick, 'missing') AS fitzpatrick, coalesce(ethnicity, 'missing') AS ethnicity, coalesce(race, 'missing') AS race, coalesce(impression_1, 'missing') AS impression_1, coalesce(impression_2, 'missing') AS impression_2, coalesce(impression_3, 'missing') AS impression_3 FROM m),
fit AS (SELECT * FROM c WHERE record_id IS NOT NULL AND record_id % 10 < 7),
v_location AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code, count(*) OVER () AS k FROM (SELECT DISTINCT location AS v FROM fit)),
v_gender AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code, count(*) OVER () AS k FROM (SELECT DISTINCT gender AS v FROM fit)),
v_fitzpatrick AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code, count(*) OVER () AS k FROM (SELECT DISTINCT fitzpatrick AS v FROM fit)),
v_ethnicity AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code, count(*) OVER () AS k FROM (SELECT DISTINCT ethnicity AS v FROM fit)),
v_race AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code, count(*) OVER () AS k FROM (SELECT DISTINCT race AS v FROM fit)),
v_impression_1 AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code, count(*) OVER () AS k FROM (SELECT DISTINCT impression_1 AS v FROM fit)),
v_impression_2 AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code, count(*) OVER () AS k FROM (SELECT DISTINCT impression_2 AS v FROM fit)),
v_impression_3 AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code, count(*) OVER () AS k FROM (SELECT DISTINCT impression_3 AS v FROM fit)),
kk AS (SELECT 1 AS one)
SELECT c.photo_id,
  coalesce((SELECT code FROM v_location WHERE v = c.location), CAST((SELECT count(*) FROM v_location) AS INTEGER)) AS location,
  coalesce((SELECT code FROM v_gender WHERE v = c.gender), CAST((SELECT count(*) FROM v_gender) AS INTEGER)) AS gender,
  coalesce((SELECT code FROM v_fitzpatrick WHERE v = c.fitzpatrick), CAST((SELECT count(*) FROM v_fitzpatrick) AS INTEGER)) AS fitzpatrick,
  coalesce((SELECT code FROM v_ethnicity WHERE v = c.ethnicity), CAST((SELECT count(*) FROM v_ethnicity) AS INTEGER)) AS ethnicity,
  coalesce((SELECT code FROM v_race WHERE v = c.race), CAST((SELECT count(*) FROM v_race) AS INTEGER)) AS race,
  coalesce((SELECT code FROM v_impression_1 WHERE v = c.impression_1), CAST((SELECT count(*) FROM v_impression_1) AS INTEGER)) AS impression_1,
  coalesce((SELECT code FROM v_impression_2 WHERE v = c.impression_2), CAST((SELECT count(*) FROM v_impression_2) AS INTEGER)) AS impression_2,
  coalesce((SELECT code FROM v_impression_3 WHERE v = c.impression_3), CAST((SELECT count(*) FROM v_impression_3) AS INTEGER)) AS impression_3
FROM c
