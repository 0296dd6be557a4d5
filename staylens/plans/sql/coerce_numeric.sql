-- The seventeen numeric booking columns parsed from text, absolute values.
SELECT booking_id, source_db, abs(CASE WHEN regexp_full_match(regexp_replace(arrival_date_year, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(arrival_date_year, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS arrival_date_year, abs(CASE WHEN regexp_full_match(regexp_replace(arrival_date_week_number, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(arrival_date_week_number, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS arrival_date_week_number, abs(CASE WHEN regexp_full_match(regexp_replace(arrival_date_day_of_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(arrival_date_day_of_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS arrival_date_day_of_month, abs(CASE WHEN regexp_full_match(regexp_replace(is_repeated_guest, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(is_repeated_guest, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS is_repeated_guest, abs(CASE WHEN regexp_full_match(regexp_replace(lead_time, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lead_time, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS lead_time, abs(CASE WHEN regexp_full_match(regexp_replace(stays_in_weekend_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(stays_in_weekend_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS stays_in_weekend_nights, abs(CASE WHEN regexp_full_match(regexp_replace(stays_in_week_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(stays_in_week_nights, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS stays_in_week_nights, abs(CASE WHEN regexp_full_match(regexp_replace(adults, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(adults, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS adults, abs(CASE WHEN regexp_full_match(regexp_replace(children, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(children, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS children, abs(CASE WHEN regexp_full_match(regexp_replace(babies, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(babies, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS babies, abs(CASE WHEN regexp_full_match(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS previous_cancellations, abs(CASE WHEN regexp_full_match(regexp_replace(previous_bookings_not_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(previous_bookings_not_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS previous_bookings_not_canceled, abs(CASE WHEN regexp_full_match(regexp_replace(booking_changes, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(booking_changes, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS booking_changes, abs(CASE WHEN regexp_full_match(regexp_replace(days_in_waiting_list, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(days_in_waiting_list, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS days_in_waiting_list, abs(CASE WHEN regexp_full_match(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS adr, abs(CASE WHEN regexp_full_match(regexp_replace(required_car_parking_spaces, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(required_car_parking_spaces, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS required_car_parking_spaces, abs(CASE WHEN regexp_full_match(regexp_replace(total_of_special_requests, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(total_of_special_requests, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) AS total_of_special_requests FROM bookings
