-- The ten most frequent comments of each rating.
WITH r AS (SELECT DISTINCT * FROM reviews),
c AS (SELECT CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) IN (0,1,2,3,4,5,6) THEN CAST(CASE WHEN regexp_full_match(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS rating, coalesce(lower(regexp_replace(comments, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')), '') AS comment FROM r),
n AS (SELECT rating, comment, CAST(count(*) AS BIGINT) AS rows FROM c WHERE rating IS NOT NULL GROUP BY ALL),
k AS (SELECT rating, CAST(row_number() OVER (PARTITION BY rating ORDER BY rows DESC, comment) AS INTEGER) AS rank, comment, rows FROM n)
SELECT * FROM k WHERE rank <= 10
