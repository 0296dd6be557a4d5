-- Bookings, cancellations and mean daily rate per hotel and arrival month.
WITH b AS (SELECT DISTINCT * FROM bookings),
r AS (SELECT lower(regexp_replace(hotel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) AS hotel, CAST(trunc(abs(CASE WHEN regexp_full_match(regexp_replace(arrival_date_year, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(arrival_date_year, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END)) AS INTEGER) AS arrival_year,
      CAST(CASE CASE lower(regexp_replace(arrival_date_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'jan' THEN 'january' WHEN 'feb' THEN 'february' WHEN 'mar' THEN 'march' WHEN 'apr' THEN 'april' WHEN 'may' THEN 'may' WHEN 'jun' THEN 'june' WHEN 'jul' THEN 'july' WHEN 'aug' THEN 'august' WHEN 'sep' THEN 'september' WHEN 'oct' THEN 'october' WHEN 'nov' THEN 'november' WHEN 'dec' THEN 'december' ELSE lower(regexp_replace(arrival_date_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END AS INTEGER) AS arrival_month, CASE CASE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'no' THEN '0' WHEN 'false' THEN '0' WHEN '0' THEN '0' WHEN '0.0' THEN '0' WHEN 'yes' THEN '1' WHEN 'true' THEN '1' WHEN '1' THEN '1' WHEN '1.0' THEN '1' ELSE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END WHEN '1' THEN 1 WHEN '0' THEN 0 END AS c, abs(CASE WHEN regexp_full_match(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS adr FROM b)
SELECT hotel, arrival_year, arrival_month, CAST(count(*) AS BIGINT) AS bookings,
  CAST(count(*) FILTER (WHERE c = 1) AS BIGINT) AS canceled, avg(c) AS cancel_rate, avg(adr) AS avg_adr
FROM r WHERE hotel IS NOT NULL AND hotel <> '' AND arrival_year IS NOT NULL AND arrival_month IS NOT NULL GROUP BY ALL
