-- Canonical labels of the booking label columns.
SELECT booking_id, source_db, lower(regexp_replace(hotel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) AS hotel, CASE WHEN lower(regexp_replace(meal, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'null', '-', '') THEN NULL ELSE CASE lower(regexp_replace(meal, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'bb (bed & breakfast)' THEN 'BB (Bed & Breakfast)' WHEN 'fb (full board)' THEN 'FB (Full Board)' WHEN 'hb (half board)' THEN 'HB (Half Board)' WHEN 'sc (self catering)' THEN 'SC (Self Catering)' WHEN 'missing' THEN 'missing' WHEN 'undefined' THEN 'undefined' WHEN 'na' THEN 'SC (Self Catering)' WHEN 'n/a' THEN 'SC (Self Catering)' WHEN 'bb' THEN 'BB (Bed & Breakfast)' WHEN 'hb' THEN 'HB (Half Board)' WHEN 'fb' THEN 'FB (Full Board)' WHEN 'sc' THEN 'SC (Self Catering)' ELSE lower(regexp_replace(meal, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END AS meal, CASE WHEN lower(regexp_replace(market_segment, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'nan', 'null', 'na', '-', '') THEN NULL ELSE CASE lower(regexp_replace(market_segment, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'aviation' THEN 'aviation' WHEN 'complementary' THEN 'complementary' WHEN 'corporate' THEN 'corporate' WHEN 'direct' THEN 'direct' WHEN 'groups' THEN 'groups' WHEN 'missing' THEN 'missing' WHEN 'offline-ta/to' THEN 'offline-ta/to' WHEN 'online-ta' THEN 'online-ta' WHEN 'undefined' THEN 'undefined' WHEN 'offline  ta/to' THEN 'offline-ta/to' WHEN 'offline  ta/t0' THEN 'offline-ta/to' WHEN 'offline ta/to' THEN 'offline-ta/to' WHEN 'offline ta/t0' THEN 'offline-ta/to' WHEN 'onlin ta' THEN 'online-ta' WHEN 'online  ta' THEN 'online-ta' WHEN 'online ta' THEN 'online-ta' ELSE lower(regexp_replace(market_segment, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END AS market_segment, CASE WHEN lower(regexp_replace(distribution_channel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'null', '-', '') THEN NULL ELSE CASE lower(regexp_replace(distribution_channel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'corporate' THEN 'corporate' WHEN 'direct' THEN 'direct' WHEN 'gds' THEN 'gds' WHEN 'missing' THEN 'missing' WHEN 'ta/to' THEN 'ta/to' WHEN 'undefined' THEN 'undefined' ELSE lower(regexp_replace(distribution_channel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END AS distribution_channel, CASE WHEN lower(regexp_replace(deposit_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'null', '-', '') THEN NULL ELSE CASE lower(regexp_replace(deposit_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'no-deposit' THEN 'no-deposit' WHEN 'non-refund' THEN 'non-refund' WHEN 'refundable' THEN 'refundable' WHEN 'no depost' THEN 'no-deposit' WHEN 'no  deposit' THEN 'no-deposit' WHEN 'no deposit' THEN 'no-deposit' WHEN 'non refund' THEN 'non-refund' WHEN 'non  refund' THEN 'non-refund' ELSE lower(regexp_replace(deposit_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END AS deposit_type, CASE WHEN lower(regexp_replace(customer_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'null', 'na', 'n/a', '-', '') THEN NULL ELSE CASE lower(regexp_replace(customer_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'contract' THEN 'contract' WHEN 'group' THEN 'group' WHEN 'missing' THEN 'missing' WHEN 'transient' THEN 'transient' WHEN 'transient-party' THEN 'transient-party' WHEN 'transiant' THEN 'transient' ELSE lower(regexp_replace(customer_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END AS customer_type, lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) AS reservation_status, CASE WHEN lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', '-', '') THEN NULL ELSE CASE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'singapore' THEN 'sgp' WHEN 'australia' THEN 'aus' WHEN 'indonesia' THEN 'idn' WHEN 'taiwan' THEN 'twn' WHEN 'china' THEN 'chn' WHEN 'united kingdom' THEN 'uk' WHEN 'south korea' THEN 'kor' WHEN 'philippines' THEN 'phl' WHEN 'hong kong' THEN 'hk' WHEN 'new zealand' THEN 'nzl' WHEN 'thailand' THEN 'tha' WHEN 'myanmar' THEN 'mmr' WHEN 'united states' THEN 'usa' WHEN 'vietnam' THEN 'vnm' WHEN 'japan' THEN 'jpn' WHEN 'malaysia' THEN 'mys' WHEN 'india' THEN 'ind' WHEN 'hkg' THEN 'hk' ELSE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END AS country, CASE lower(regexp_replace(arrival_date_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'jan' THEN 'january' WHEN 'feb' THEN 'february' WHEN 'mar' THEN 'march' WHEN 'apr' THEN 'april' WHEN 'may' THEN 'may' WHEN 'jun' THEN 'june' WHEN 'jul' THEN 'july' WHEN 'aug' THEN 'august' WHEN 'sep' THEN 'september' WHEN 'oct' THEN 'october' WHEN 'nov' THEN 'november' WHEN 'dec' THEN 'december' ELSE lower(regexp_replace(arrival_date_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END AS arrival_date_month, CASE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'no' THEN '0' WHEN 'false' THEN '0' WHEN '0' THEN '0' WHEN '0.0' THEN '0' WHEN 'yes' THEN '1' WHEN 'true' THEN '1' WHEN '1' THEN '1' WHEN '1.0' THEN '1' ELSE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END AS is_canceled FROM bookings
