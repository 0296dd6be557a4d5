-- Cancellation rate per value of seven dimensions; null is its own value.
WITH l AS (SELECT 'hotel' AS dimension, lower(regexp_replace(hotel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) AS value, CASE CASE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'no' THEN '0' WHEN 'false' THEN '0' WHEN '0' THEN '0' WHEN '0.0' THEN '0' WHEN 'yes' THEN '1' WHEN 'true' THEN '1' WHEN '1' THEN '1' WHEN '1.0' THEN '1' ELSE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END WHEN '1' THEN 1 WHEN '0' THEN 0 END AS c FROM bookings UNION ALL SELECT 'meal' AS dimension, CASE WHEN lower(regexp_replace(meal, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'null', '-', '') THEN NULL ELSE CASE lower(regexp_replace(meal, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'bb (bed & breakfast)' THEN 'BB (Bed & Breakfast)' WHEN 'fb (full board)' THEN 'FB (Full Board)' WHEN 'hb (half board)' THEN 'HB (Half Board)' WHEN 'sc (self catering)' THEN 'SC (Self Catering)' WHEN 'missing' THEN 'missing' WHEN 'undefined' THEN 'undefined' WHEN 'na' THEN 'SC (Self Catering)' WHEN 'n/a' THEN 'SC (Self Catering)' WHEN 'bb' THEN 'BB (Bed & Breakfast)' WHEN 'hb' THEN 'HB (Half Board)' WHEN 'fb' THEN 'FB (Full Board)' WHEN 'sc' THEN 'SC (Self Catering)' ELSE lower(regexp_replace(meal, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END AS value, CASE CASE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'no' THEN '0' WHEN 'false' THEN '0' WHEN '0' THEN '0' WHEN '0.0' THEN '0' WHEN 'yes' THEN '1' WHEN 'true' THEN '1' WHEN '1' THEN '1' WHEN '1.0' THEN '1' ELSE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END WHEN '1' THEN 1 WHEN '0' THEN 0 END AS c FROM bookings UNION ALL SELECT 'market_segment' AS dimension, CASE WHEN lower(regexp_replace(market_segment, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'nan', 'null', 'na', '-', '') THEN NULL ELSE CASE lower(regexp_replace(market_segment, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'aviation' THEN 'aviation' WHEN 'complementary' THEN 'complementary' WHEN 'corporate' THEN 'corporate' WHEN 'direct' THEN 'direct' WHEN 'groups' THEN 'groups' WHEN 'missing' THEN 'missing' WHEN 'offline-ta/to' THEN 'offline-ta/to' WHEN 'online-ta' THEN 'online-ta' WHEN 'undefined' THEN 'undefined' WHEN 'offline  ta/to' THEN 'offline-ta/to' WHEN 'offline  ta/t0' THEN 'offline-ta/to' WHEN 'offline ta/to' THEN 'offline-ta/to' WHEN 'offline ta/t0' THEN 'offline-ta/to' WHEN 'onlin ta' THEN 'online-ta' WHEN 'online  ta' THEN 'online-ta' WHEN 'online ta' THEN 'online-ta' ELSE lower(regexp_replace(market_segment, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END AS value, CASE CASE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'no' THEN '0' WHEN 'false' THEN '0' WHEN '0' THEN '0' WHEN '0.0' THEN '0' WHEN 'yes' THEN '1' WHEN 'true' THEN '1' WHEN '1' THEN '1' WHEN '1.0' THEN '1' ELSE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END WHEN '1' THEN 1 WHEN '0' THEN 0 END AS c FROM bookings UNION ALL SELECT 'distribution_channel' AS dimension, CASE WHEN lower(regexp_replace(distribution_channel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'null', '-', '') THEN NULL ELSE CASE lower(regexp_replace(distribution_channel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'corporate' THEN 'corporate' WHEN 'direct' THEN 'direct' WHEN 'gds' THEN 'gds' WHEN 'missing' THEN 'missing' WHEN 'ta/to' THEN 'ta/to' WHEN 'undefined' THEN 'undefined' ELSE lower(regexp_replace(distribution_channel, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END AS value, CASE CASE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'no' THEN '0' WHEN 'false' THEN '0' WHEN '0' THEN '0' WHEN '0.0' THEN '0' WHEN 'yes' THEN '1' WHEN 'true' THEN '1' WHEN '1' THEN '1' WHEN '1.0' THEN '1' ELSE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END WHEN '1' THEN 1 WHEN '0' THEN 0 END AS c FROM bookings UNION ALL SELECT 'deposit_type' AS dimension, CASE WHEN lower(regexp_replace(deposit_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'null', '-', '') THEN NULL ELSE CASE lower(regexp_replace(deposit_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'no-deposit' THEN 'no-deposit' WHEN 'non-refund' THEN 'non-refund' WHEN 'refundable' THEN 'refundable' WHEN 'no depost' THEN 'no-deposit' WHEN 'no  deposit' THEN 'no-deposit' WHEN 'no deposit' THEN 'no-deposit' WHEN 'non refund' THEN 'non-refund' WHEN 'non  refund' THEN 'non-refund' ELSE lower(regexp_replace(deposit_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END AS value, CASE CASE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'no' THEN '0' WHEN 'false' THEN '0' WHEN '0' THEN '0' WHEN '0.0' THEN '0' WHEN 'yes' THEN '1' WHEN 'true' THEN '1' WHEN '1' THEN '1' WHEN '1.0' THEN '1' ELSE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END WHEN '1' THEN 1 WHEN '0' THEN 0 END AS c FROM bookings UNION ALL SELECT 'customer_type' AS dimension, CASE WHEN lower(regexp_replace(customer_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', 'null', 'na', 'n/a', '-', '') THEN NULL ELSE CASE lower(regexp_replace(customer_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'contract' THEN 'contract' WHEN 'group' THEN 'group' WHEN 'missing' THEN 'missing' WHEN 'transient' THEN 'transient' WHEN 'transient-party' THEN 'transient-party' WHEN 'transiant' THEN 'transient' ELSE lower(regexp_replace(customer_type, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END AS value, CASE CASE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'no' THEN '0' WHEN 'false' THEN '0' WHEN '0' THEN '0' WHEN '0.0' THEN '0' WHEN 'yes' THEN '1' WHEN 'true' THEN '1' WHEN '1' THEN '1' WHEN '1.0' THEN '1' ELSE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END WHEN '1' THEN 1 WHEN '0' THEN 0 END AS c FROM bookings UNION ALL SELECT 'arrival_date_year' AS dimension, CAST(CAST(trunc(abs(CASE WHEN regexp_full_match(regexp_replace(arrival_date_year, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(arrival_date_year, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END)) AS BIGINT) AS VARCHAR) AS value, CASE CASE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'no' THEN '0' WHEN 'false' THEN '0' WHEN '0' THEN '0' WHEN '0.0' THEN '0' WHEN 'yes' THEN '1' WHEN 'true' THEN '1' WHEN '1' THEN '1' WHEN '1.0' THEN '1' ELSE lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END WHEN '1' THEN 1 WHEN '0' THEN 0 END AS c FROM bookings),
a AS (SELECT dimension, value, CAST(count(*) AS BIGINT) AS rows, avg(c) AS cancel_rate FROM l GROUP BY ALL)
SELECT dimension, value, rows, cancel_rate,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY cancel_rate DESC NULLS LAST, value ASC NULLS LAST) AS INTEGER) AS rank FROM a
