-- Revenue exposure to cancellation per booking.
WITH r AS (SELECT booking_id, source_db,
  abs(CASE WHEN regexp_full_match(regexp_replace(stays_in_weekend_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(stays_in_weekend_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) + abs(CASE WHEN regexp_full_match(regexp_replace(stays_in_week_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(stays_in_week_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS total_nights,
  abs(CASE WHEN regexp_full_match(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS adr, abs(CASE WHEN regexp_full_match(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS pc,
  abs(CASE WHEN regexp_full_match(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) + abs(CASE WHEN regexp_full_match(regexp_replace(previous_bookings_not_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(previous_bookings_not_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS tot FROM bookings),
s AS (SELECT *, adr * total_nights AS potential_revenue,
  pc / CASE WHEN tot = 0 THEN 1.0 ELSE tot END AS rate FROM r)
SELECT booking_id, source_db, total_nights, potential_revenue, tot AS total_previous_bookings,
  rate AS cancellation_history_rate, rate AS historical_cancel_rate,
  potential_revenue * rate AS revenue_cancellation_exposure, potential_revenue * rate AS revenue_at_risk,
  CASE WHEN total_nights IS NULL THEN 'Unknown' WHEN total_nights <= 2.0 THEN 'Staycation stay (0-2 days)' WHEN total_nights <= 4.0 THEN 'Mid stay (2–4 days)' WHEN total_nights <= 7.0 THEN 'Mid stay (4–7 days)' WHEN total_nights <= 14.0 THEN 'Long stay (7–14 days)' WHEN total_nights <= 30.0 THEN 'Long stay (15–30 days)' ELSE 'Extreme Long stay (30+ days)' END AS total_nights_group
FROM s
