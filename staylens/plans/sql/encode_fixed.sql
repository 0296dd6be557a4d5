-- Fixed codes of the seven coded labels; unknown labels get -1.
SELECT booking_id, source_db, CAST(coalesce(CASE coalesce(lower(regexp_replace(hotel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')), 'missing') WHEN 'airport hotel' THEN 0 WHEN 'city hotel' THEN 1 END, -1) AS INTEGER) AS hotel_code, CAST(coalesce(CASE coalesce(CASE WHEN lower(regexp_replace(meal, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'null', '-', '') THEN NULL ELSE CASE lower(regexp_replace(meal, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'bb (bed & breakfast)' THEN 'BB (Bed & Breakfast)' WHEN 'fb (full board)' THEN 'FB (Full Board)' WHEN 'hb (half board)' THEN 'HB (Half Board)' WHEN 'sc (self catering)' THEN 'SC (Self Catering)' WHEN 'missing' THEN 'missing' WHEN 'undefined' THEN 'undefined' WHEN 'na' THEN 'SC (Self Catering)' WHEN 'n/a' THEN 'SC (Self Catering)' WHEN 'bb' THEN 'BB (Bed & Breakfast)' WHEN 'hb' THEN 'HB (Half Board)' WHEN 'fb' THEN 'FB (Full Board)' WHEN 'sc' THEN 'SC (Self Catering)' ELSE lower(regexp_replace(meal, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END, 'missing') WHEN 'BB (Bed & Breakfast)' THEN 0 WHEN 'FB (Full Board)' THEN 1 WHEN 'HB (Half Board)' THEN 2 WHEN 'SC (Self Catering)' THEN 3 WHEN 'missing' THEN 4 WHEN 'undefined' THEN 5 END, -1) AS INTEGER) AS meal_code, CAST(coalesce(CASE coalesce(CASE WHEN lower(regexp_replace(market_segment, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'nan', 'null', 'na', '-', '') THEN NULL ELSE CASE lower(regexp_replace(market_segment, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'aviation' THEN 'aviation' WHEN 'complementary' THEN 'complementary' WHEN 'corporate' THEN 'corporate' WHEN 'direct' THEN 'direct' WHEN 'groups' THEN 'groups' WHEN 'missing' THEN 'missing' WHEN 'offline-ta/to' THEN 'offline-ta/to' WHEN 'online-ta' THEN 'online-ta' WHEN 'undefined' THEN 'undefined' WHEN 'offline  ta/to' THEN 'offline-ta/to' WHEN 'offline  ta/t0' THEN 'offline-ta/to' WHEN 'offline ta/to' THEN 'offline-ta/to' WHEN 'offline ta/t0' THEN 'offline-ta/to' WHEN 'onlin ta' THEN 'online-ta' WHEN 'online  ta' THEN 'online-ta' WHEN 'online ta' THEN 'online-ta' ELSE lower(regexp_replace(market_segment, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END, 'missing') WHEN 'aviation' THEN 0 WHEN 'complementary' THEN 1 WHEN 'corporate' THEN 2 WHEN 'direct' THEN 3 WHEN 'groups' THEN 4 WHEN 'missing' THEN 5 WHEN 'offline-ta/to' THEN 6 WHEN 'online-ta' THEN 7 WHEN 'undefined' THEN 8 END, -1) AS INTEGER) AS market_segment_code, CAST(coalesce(CASE coalesce(CASE WHEN lower(regexp_replace(distribution_channel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'null', '-', '') THEN NULL ELSE CASE lower(regexp_replace(distribution_channel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'corporate' THEN 'corporate' WHEN 'direct' THEN 'direct' WHEN 'gds' THEN 'gds' WHEN 'missing' THEN 'missing' WHEN 'ta/to' THEN 'ta/to' WHEN 'undefined' THEN 'undefined' ELSE lower(regexp_replace(distribution_channel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END, 'missing') WHEN 'corporate' THEN 0 WHEN 'direct' THEN 1 WHEN 'gds' THEN 2 WHEN 'missing' THEN 3 WHEN 'ta/to' THEN 4 WHEN 'undefined' THEN 5 END, -1) AS INTEGER) AS distribution_channel_code, CAST(coalesce(CASE coalesce(CASE WHEN lower(regexp_replace(deposit_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'null', '-', '') THEN NULL ELSE CASE lower(regexp_replace(deposit_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'no-deposit' THEN 'no-deposit' WHEN 'non-refund' THEN 'non-refund' WHEN 'refundable' THEN 'refundable' WHEN 'no depost' THEN 'no-deposit' WHEN 'no  deposit' THEN 'no-deposit' WHEN 'no deposit' THEN 'no-deposit' WHEN 'non refund' THEN 'non-refund' WHEN 'non  refund' THEN 'non-refund' ELSE lower(regexp_replace(deposit_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END, 'missing') WHEN 'no-deposit' THEN 0 WHEN 'non-refund' THEN 1 WHEN 'refundable' THEN 2 END, -1) AS INTEGER) AS deposit_type_code, CAST(coalesce(CASE coalesce(CASE WHEN lower(regexp_replace(customer_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'null', 'na', 'n/a', '-', '') THEN NULL ELSE CASE lower(regexp_replace(customer_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'contract' THEN 'contract' WHEN 'group' THEN 'group' WHEN 'missing' THEN 'missing' WHEN 'transient' THEN 'transient' WHEN 'transient-party' THEN 'transient-party' WHEN 'transiant' THEN 'transient' ELSE lower(regexp_replace(customer_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END, 'missing') WHEN 'contract' THEN 0 WHEN 'group' THEN 1 WHEN 'missing' THEN 2 WHEN 'transient' THEN 3 WHEN 'transient-party' THEN 4 END, -1) AS INTEGER) AS customer_type_code, CAST(coalesce(CASE coalesce(lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')), 'missing') WHEN 'canceled' THEN 0 WHEN 'check-out' THEN 1 WHEN 'no-show' THEN 2 END, -1) AS INTEGER) AS reservation_status_code FROM bookings
