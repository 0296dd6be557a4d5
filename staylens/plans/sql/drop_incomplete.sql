-- Rows before and after dropping rows with any null or 'none'.
WITH f AS (SELECT (booking_id IS NULL OR client_email IS NULL OR hotel IS NULL OR meal IS NULL OR market_segment IS NULL OR distribution_channel IS NULL OR deposit_type IS NULL OR customer_type IS NULL OR reservation_status IS NULL OR country IS NULL OR agent IS NULL OR company IS NULL OR promo_code IS NULL OR arrival_date_year IS NULL OR arrival_date_month IS NULL OR arrival_date_week_number IS NULL OR arrival_date_day_of_month IS NULL OR is_canceled IS NULL OR is_repeated_guest IS NULL OR lead_time IS NULL OR stays_in_weekend_nights IS NULL OR stays_in_week_nights IS NULL OR adults IS NULL OR children IS NULL OR babies IS NULL OR previous_cancellations IS NULL OR previous_bookings_not_canceled IS NULL OR booking_changes IS NULL OR days_in_waiting_list IS NULL OR adr IS NULL OR required_car_parking_spaces IS NULL OR total_of_special_requests IS NULL OR source_db IS NULL OR coalesce(lower(regexp_replace(client_email, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(hotel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(meal, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(market_segment, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(distribution_channel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(deposit_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(customer_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(agent, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(company, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(promo_code, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(arrival_date_year, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(arrival_date_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(arrival_date_week_number, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(arrival_date_day_of_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(is_repeated_guest, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(lead_time, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(stays_in_weekend_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(stays_in_week_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(adults, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(children, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(babies, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(previous_bookings_not_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(booking_changes, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(days_in_waiting_list, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(required_car_parking_spaces, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(total_of_special_requests, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none' OR lower(regexp_replace(source_db, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) = 'none', false)) AS bad FROM bookings)
SELECT CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_after,
  CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_dropped,
  CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE bad) / count(*), 2) ELSE 0.0 END AS dropped_pct FROM f
