-- The twenty most frequent cleaned comments among bad reviews.
WITH r AS (SELECT DISTINCT * FROM reviews),
c AS (SELECT regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(comments, '')), 'ðÿ[^\s\x{0b}\x{85}\pZ]*', ' ', 'g'), '[^a-z0-9\s\x{0b}\x{85}\pZ]', ' ', 'g'), '[\s\x{0b}\x{85}\pZ]+', ' ', 'g'), '^ | $', '', 'g') AS comment FROM r WHERE CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) IN (0,1,2,3,4,5,6) THEN CAST(CASE WHEN regexp_full_match(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS INTEGER) END <= 2),
n AS (SELECT comment, CAST(count(*) AS BIGINT) AS rows FROM c WHERE comment <> '' GROUP BY comment)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, comment) AS INTEGER) AS rank, comment, rows
FROM n ORDER BY rows DESC, comment LIMIT 20
