-- Distinct booking rows as stored, with the number of copies of each.
SELECT booking_id, client_email, hotel, meal, market_segment, distribution_channel, deposit_type, customer_type, reservation_status, country, agent, company, promo_code, arrival_date_year, arrival_date_month, arrival_date_week_number, arrival_date_day_of_month, is_canceled, is_repeated_guest, lead_time, stays_in_weekend_nights, stays_in_week_nights, adults, children, babies, previous_cancellations, previous_bookings_not_canceled, booking_changes, days_in_waiting_list, adr, required_car_parking_spaces, total_of_special_requests, source_db, CAST(count(*) AS BIGINT) AS copies FROM bookings GROUP BY ALL
