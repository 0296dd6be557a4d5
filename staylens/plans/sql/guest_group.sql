-- Guests per booking and the party label.
SELECT booking_id, source_db,
  coalesce(abs(CASE WHEN regexp_full_match(regexp_replace(adults, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(adults, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END), 0) + coalesce(abs(CASE WHEN regexp_full_match(regexp_replace(children, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(children, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END), 0) + coalesce(abs(CASE WHEN regexp_full_match(regexp_replace(babies, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(babies, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END), 0) AS total_guests,
  CASE WHEN abs(CASE WHEN regexp_full_match(regexp_replace(children, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(children, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) > 0 OR abs(CASE WHEN regexp_full_match(regexp_replace(babies, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(babies, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) > 0 THEN 'Family'
       WHEN abs(CASE WHEN regexp_full_match(regexp_replace(children, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(children, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) = 0 AND abs(CASE WHEN regexp_full_match(regexp_replace(babies, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(babies, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) = 0 AND abs(CASE WHEN regexp_full_match(regexp_replace(adults, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(adults, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) = 1 THEN 'Single'
       WHEN abs(CASE WHEN regexp_full_match(regexp_replace(children, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(children, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) = 0 AND abs(CASE WHEN regexp_full_match(regexp_replace(babies, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(babies, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) = 0 AND abs(CASE WHEN regexp_full_match(regexp_replace(adults, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(adults, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) = 2 THEN 'Couple'
       WHEN abs(CASE WHEN regexp_full_match(regexp_replace(children, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(children, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) = 0 AND abs(CASE WHEN regexp_full_match(regexp_replace(babies, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(babies, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) = 0 AND abs(CASE WHEN regexp_full_match(regexp_replace(adults, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(adults, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) >= 3 THEN 'Group'
       ELSE 'Unknown' END AS guest_group
FROM bookings
