-- True nulls of five merged columns become 'nan'.
WITH files AS (SELECT db_file, folder, table_names FROM source_files),
b AS (SELECT *, NULLIF(lower(regexp_replace(client_email, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')), '') AS k FROM bookings
      WHERE source_db IN (SELECT db_file FROM files WHERE list_contains(table_names, 'bookings'))),
r AS (SELECT review_id, rating, comments AS comment, source_db AS r_src, NULLIF(lower(regexp_replace(client_email, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')), '') AS rk FROM reviews
      WHERE source_db IN (SELECT db_file FROM files WHERE list_contains(table_names, 'reviews'))),
j AS (SELECT b.booking_id, b.hotel, b.meal, b.market_segment, b.distribution_channel, b.deposit_type, b.customer_type, b.reservation_status, b.country, b.agent, b.company, b.promo_code, b.arrival_date_year, b.arrival_date_month, b.arrival_date_week_number, b.arrival_date_day_of_month, b.is_canceled, b.is_repeated_guest, b.lead_time, b.stays_in_weekend_nights, b.stays_in_week_nights, b.adults, b.children, b.babies, b.previous_cancellations, b.previous_bookings_not_canceled, b.booking_changes, b.days_in_waiting_list, b.adr, b.required_car_parking_spaces, b.total_of_special_requests, coalesce(b.k, r.rk) AS client_email, r.review_id, r.rating, r.comment,
             coalesce(b.source_db, r.r_src) AS source_db
      FROM b FULL OUTER JOIN r ON b.source_db = r.r_src AND b.k = r.rk),
d AS (SELECT *, row_number() OVER (PARTITION BY client_email, hotel, meal, market_segment, distribution_channel, deposit_type, customer_type, reservation_status, country, agent, company, promo_code, arrival_date_year, arrival_date_month
                                   ORDER BY source_db NULLS LAST, booking_id NULLS LAST, review_id NULLS LAST, booking_id ASC NULLS FIRST, arrival_date_week_number ASC NULLS FIRST, arrival_date_day_of_month ASC NULLS FIRST, is_canceled ASC NULLS FIRST, is_repeated_guest ASC NULLS FIRST, lead_time ASC NULLS FIRST, stays_in_weekend_nights ASC NULLS FIRST, stays_in_week_nights ASC NULLS FIRST, adults ASC NULLS FIRST, children ASC NULLS FIRST, babies ASC NULLS FIRST, previous_cancellations ASC NULLS FIRST, previous_bookings_not_canceled ASC NULLS FIRST, booking_changes ASC NULLS FIRST, days_in_waiting_list ASC NULLS FIRST, adr ASC NULLS FIRST, required_car_parking_spaces ASC NULLS FIRST, total_of_special_requests ASC NULLS FIRST, review_id ASC NULLS FIRST, rating ASC NULLS FIRST, comment ASC NULLS FIRST, source_db ASC NULLS FIRST) AS rn FROM j),
merged AS (SELECT booking_id, client_email, hotel, meal, market_segment, distribution_channel, deposit_type, customer_type, reservation_status, country, agent, company, promo_code, arrival_date_year, arrival_date_month, arrival_date_week_number, arrival_date_day_of_month, is_canceled, is_repeated_guest, lead_time, stays_in_weekend_nights, stays_in_week_nights, adults, children, babies, previous_cancellations, previous_bookings_not_canceled, booking_changes, days_in_waiting_list, adr, required_car_parking_spaces, total_of_special_requests, review_id, rating, comment, source_db FROM d WHERE rn = 1)
SELECT source_db, booking_id, review_id, coalesce(country, 'nan') AS country, coalesce(agent, 'nan') AS agent,
  coalesce(company, 'nan') AS company, coalesce(promo_code, 'nan') AS promo_code, coalesce(comment, 'nan') AS comment FROM merged
