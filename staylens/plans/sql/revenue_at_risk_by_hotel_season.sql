-- Bookings, cancellation rate and revenue at risk per hotel and season.
WITH b AS (SELECT DISTINCT * FROM bookings),
r AS (
  SELECT lower(regexp_replace(hotel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) AS hotel,
         CASE WHEN CASE lower(regexp_replace(arrival_date_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'jan' THEN 'january' WHEN 'feb' THEN 'february' WHEN 'mar' THEN 'march' WHEN 'apr' THEN 'april' WHEN 'may' THEN 'may' WHEN 'jun' THEN 'june' WHEN 'jul' THEN 'july' WHEN 'aug' THEN 'august' WHEN 'sep' THEN 'september' WHEN 'oct' THEN 'october' WHEN 'nov' THEN 'november' WHEN 'dec' THEN 'december' ELSE lower(regexp_replace(arrival_date_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END IN ('june', 'july', 'august', 'december') THEN 'peak_season' WHEN CASE lower(regexp_replace(arrival_date_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'jan' THEN 'january' WHEN 'feb' THEN 'february' WHEN 'mar' THEN 'march' WHEN 'apr' THEN 'april' WHEN 'may' THEN 'may' WHEN 'jun' THEN 'june' WHEN 'jul' THEN 'july' WHEN 'aug' THEN 'august' WHEN 'sep' THEN 'september' WHEN 'oct' THEN 'october' WHEN 'nov' THEN 'november' WHEN 'dec' THEN 'december' ELSE lower(regexp_replace(arrival_date_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END IN ('january', 'february', 'march', 'april', 'may', 'september', 'october', 'november') THEN 'off_peak_season' ELSE 'others' END AS season_group,
         CASE CASE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'no' THEN '0' WHEN 'false' THEN '0' WHEN '0' THEN '0' WHEN '0.0' THEN '0' WHEN 'yes' THEN '1' WHEN 'true' THEN '1' WHEN '1' THEN '1' WHEN '1.0' THEN '1' ELSE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END WHEN '1' THEN 1 WHEN '0' THEN 0 END AS c,
         abs(CASE WHEN regexp_full_match(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS adr,
         abs(CASE WHEN regexp_full_match(regexp_replace(stays_in_weekend_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(stays_in_weekend_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) + abs(CASE WHEN regexp_full_match(regexp_replace(stays_in_week_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(stays_in_week_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS nights,
         abs(CASE WHEN regexp_full_match(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS pc,
         abs(CASE WHEN regexp_full_match(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) + abs(CASE WHEN regexp_full_match(regexp_replace(previous_bookings_not_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(previous_bookings_not_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS tot
  FROM b)
SELECT hotel, season_group, CAST(count(*) AS BIGINT) AS bookings, avg(c) AS cancel_rate,
       coalesce(sum(adr * nights * (pc / CASE WHEN tot = 0 THEN 1.0 ELSE tot END)), 0.0) AS revenue_at_risk
FROM r WHERE hotel IS NOT NULL AND hotel <> ''
GROUP BY hotel, season_group
