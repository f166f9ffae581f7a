-- Ordinal feature vectors: category codes then imputed numerics, each standardised on the fit rows.
WITH m AS (LATEST_MANIFEST),
n AS (SELECT photo_id, record_id, CASE WHEN regexp_full_match(trim(age, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(age, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS age, CASE WHEN regexp_full_match(trim(length_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(length_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS length_mm, CASE WHEN regexp_full_match(trim(width_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(width_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS width_mm, coalesce(location, 'missing') AS location, coalesce(gender, 'missing') AS gender, coalesce(fitzpatrick, 'missing') AS fitzpatrick, coalesce(ethnicity, 'missing') AS ethnicity, coalesce(race, 'missing') AS race, coalesce(impression_1, 'missing') AS impression_1, coalesce(impression_2, 'missing') AS impression_2, coalesce(impression_3, 'missing') AS impression_3 FROM m),
fit AS (SELECT * FROM n WHERE record_id IS NOT NULL AND record_id % 10 < 7),
med AS (SELECT median(age) AS age, median(length_mm) AS length_mm, median(width_mm) AS width_mm FROM fit),
v_location AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT location AS v FROM fit)),
k_location AS (SELECT CAST(count(*) AS INTEGER) AS k FROM v_location),
v_gender AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT gender AS v FROM fit)),
k_gender AS (SELECT CAST(count(*) AS INTEGER) AS k FROM v_gender),
v_fitzpatrick AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT fitzpatrick AS v FROM fit)),
k_fitzpatrick AS (SELECT CAST(count(*) AS INTEGER) AS k FROM v_fitzpatrick),
v_ethnicity AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT ethnicity AS v FROM fit)),
k_ethnicity AS (SELECT CAST(count(*) AS INTEGER) AS k FROM v_ethnicity),
v_race AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT race AS v FROM fit)),
k_race AS (SELECT CAST(count(*) AS INTEGER) AS k FROM v_race),
v_impression_1 AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT impression_1 AS v FROM fit)),
k_impression_1 AS (SELECT CAST(count(*) AS INTEGER) AS k FROM v_impression_1),
v_impression_2 AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT impression_2 AS v FROM fit)),
k_impression_2 AS (SELECT CAST(count(*) AS INTEGER) AS k FROM v_impression_2),
v_impression_3 AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT impression_3 AS v FROM fit)),
k_impression_3 AS (SELECT CAST(count(*) AS INTEGER) AS k FROM v_impression_3),
coded AS (SELECT n.photo_id, n.record_id, CAST(coalesce(v_location.code, k_location.k) AS DOUBLE) AS f_location, CAST(coalesce(v_gender.code, k_gender.k) AS DOUBLE) AS f_gender, CAST(coalesce(v_fitzpatrick.code, k_fitzpatrick.k) AS DOUBLE) AS f_fitzpatrick, CAST(coalesce(v_ethnicity.code, k_ethnicity.k) AS DOUBLE) AS f_ethnicity, CAST(coalesce(v_race.code, k_race.k) AS DOUBLE) AS f_race, CAST(coalesce(v_impression_1.code, k_impression_1.k) AS DOUBLE) AS f_impression_1, CAST(coalesce(v_impression_2.code, k_impression_2.k) AS DOUBLE) AS f_impression_2, CAST(coalesce(v_impression_3.code, k_impression_3.k) AS DOUBLE) AS f_impression_3, coalesce(n.age, med.age) AS f_age, coalesce(n.length_mm, med.length_mm) AS f_length_mm, coalesce(n.width_mm, med.width_mm) AS f_width_mm FROM n LEFT JOIN v_location ON v_location.v = n.location CROSS JOIN k_location LEFT JOIN v_gender ON v_gender.v = n.gender CROSS JOIN k_gender LEFT JOIN v_fitzpatrick ON v_fitzpatrick.v = n.fitzpatrick CROSS JOIN k_fitzpatrick LEFT JOIN v_ethnicity ON v_ethnicity.v = n.ethnicity CROSS JOIN k_ethnicity LEFT JOIN v_race ON v_race.v = n.race CROSS JOIN k_race LEFT JOIN v_impression_1 ON v_impression_1.v = n.impression_1 CROSS JOIN k_impression_1 LEFT JOIN v_impression_2 ON v_impression_2.v = n.impression_2 CROSS JOIN k_impression_2 LEFT JOIN v_impression_3 ON v_impression_3.v = n.impression_3 CROSS JOIN k_impression_3 CROSS JOIN med),
st AS (SELECT avg(f_location) AS m_location, stddev_pop(f_location) AS s_location, avg(f_gender) AS m_gender, stddev_pop(f_gender) AS s_gender, avg(f_fitzpatrick) AS m_fitzpatrick, stddev_pop(f_fitzpatrick) AS s_fitzpatrick, avg(f_ethnicity) AS m_ethnicity, stddev_pop(f_ethnicity) AS s_ethnicity, avg(f_race) AS m_race, stddev_pop(f_race) AS s_race, avg(f_impression_1) AS m_impression_1, stddev_pop(f_impression_1) AS s_impression_1, avg(f_impression_2) AS m_impression_2, stddev_pop(f_impression_2) AS s_impression_2, avg(f_impression_3) AS m_impression_3, stddev_pop(f_impression_3) AS s_impression_3, avg(f_age) AS m_age, stddev_pop(f_age) AS s_age, avg(f_length_mm) AS m_length_mm, stddev_pop(f_length_mm) AS s_length_mm, avg(f_width_mm) AS m_width_mm, stddev_pop(f_width_mm) AS s_width_mm FROM coded WHERE record_id IS NOT NULL AND record_id % 10 < 7)
SELECT photo_id, [(f_location - m_location) / CASE WHEN coalesce(s_location, 0) = 0 THEN 1 ELSE s_location END, (f_gender - m_gender) / CASE WHEN coalesce(s_gender, 0) = 0 THEN 1 ELSE s_gender END, (f_fitzpatrick - m_fitzpatrick) / CASE WHEN coalesce(s_fitzpatrick, 0) = 0 THEN 1 ELSE s_fitzpatrick END, (f_ethnicity - m_ethnicity) / CASE WHEN coalesce(s_ethnicity, 0) = 0 THEN 1 ELSE s_ethnicity END, (f_race - m_race) / CASE WHEN coalesce(s_race, 0) = 0 THEN 1 ELSE s_race END, (f_impression_1 - m_impression_1) / CASE WHEN coalesce(s_impression_1, 0) = 0 THEN 1 ELSE s_impression_1 END, (f_impression_2 - m_impression_2) / CASE WHEN coalesce(s_impression_2, 0) = 0 THEN 1 ELSE s_impression_2 END, (f_impression_3 - m_impression_3) / CASE WHEN coalesce(s_impression_3, 0) = 0 THEN 1 ELSE s_impression_3 END, (f_age - m_age) / CASE WHEN coalesce(s_age, 0) = 0 THEN 1 ELSE s_age END, (f_length_mm - m_length_mm) / CASE WHEN coalesce(s_length_mm, 0) = 0 THEN 1 ELSE s_length_mm END, (f_width_mm - m_width_mm) / CASE WHEN coalesce(s_width_mm, 0) = 0 THEN 1 ELSE s_width_mm END] AS features FROM coded, st
