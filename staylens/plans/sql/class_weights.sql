-- Balanced class weights of the validated ratings.
WITH r AS (SELECT DISTINCT * FROM reviews), v AS (SELECT CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) IN (0,1,2,3,4,5,6) THEN CAST(CASE WHEN regexp_full_match(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS rating FROM r WHERE CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) IN (0,1,2,3,4,5,6) THEN CAST(CASE WHEN regexp_full_match(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS INTEGER) END IS NOT NULL),
c AS (SELECT rating, CAST(count(*) AS BIGINT) AS rows FROM v GROUP BY rating)
SELECT rating, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c
