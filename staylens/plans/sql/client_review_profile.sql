-- Per-client rating counts, bad-rating rate, mean and segment.
WITH r AS (SELECT DISTINCT * FROM reviews),
v AS (SELECT NULLIF(lower(regexp_replace(client_email, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')), '') AS client_email, CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) IN (0,1,2,3,4,5,6) THEN CAST(CASE WHEN regexp_full_match(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS rating FROM r),
p AS (SELECT client_email, CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(rating) AS BIGINT) AS n_ratings,
        CAST(count(*) FILTER (WHERE rating <= 2) AS BIGINT) AS n_bad, avg(rating) AS mean_rating
      FROM v WHERE client_email IS NOT NULL GROUP BY client_email),
profile AS (SELECT client_email, n_reviews, n_ratings, n_bad,
  CASE WHEN n_ratings > 0 THEN n_bad / n_ratings ELSE 0.0 END AS bad_rate, mean_rating,
  CASE WHEN mean_rating IS NULL THEN 'Client - unknown' WHEN mean_rating <= 2 THEN 'Client - bad review'
       WHEN mean_rating = 3 THEN 'Client - neutral review' ELSE 'Client - good review' END AS client_segment FROM p)
SELECT * FROM profile
