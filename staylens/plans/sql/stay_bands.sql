-- Season and rate, cancellation and waiting-list bands per booking.
SELECT booking_id, source_db,
  CASE WHEN CASE lower(regexp_replace(arrival_date_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'jan' THEN 'january' WHEN 'feb' THEN 'february' WHEN 'mar' THEN 'march' WHEN 'apr' THEN 'april' WHEN 'may' THEN 'may' WHEN 'jun' THEN 'june' WHEN 'jul' THEN 'july' WHEN 'aug' THEN 'august' WHEN 'sep' THEN 'september' WHEN 'oct' THEN 'october' WHEN 'nov' THEN 'november' WHEN 'dec' THEN 'december' ELSE lower(regexp_replace(arrival_date_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END IN ('june', 'july', 'august', 'december') THEN 'peak_season' WHEN CASE lower(regexp_replace(arrival_date_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'jan' THEN 'january' WHEN 'feb' THEN 'february' WHEN 'mar' THEN 'march' WHEN 'apr' THEN 'april' WHEN 'may' THEN 'may' WHEN 'jun' THEN 'june' WHEN 'jul' THEN 'july' WHEN 'aug' THEN 'august' WHEN 'sep' THEN 'september' WHEN 'oct' THEN 'october' WHEN 'nov' THEN 'november' WHEN 'dec' THEN 'december' ELSE lower(regexp_replace(arrival_date_month, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END IN ('january', 'february', 'march', 'april', 'may', 'september', 'october', 'november') THEN 'off_peak_season' ELSE 'others' END AS season_group,
  CASE WHEN abs(CASE WHEN regexp_full_match(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'Unknown' WHEN abs(CASE WHEN regexp_full_match(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) <= 100.0 THEN 'Low value (≤100)' WHEN abs(CASE WHEN regexp_full_match(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) <= 500.0 THEN 'Mid value (100–500)' WHEN abs(CASE WHEN regexp_full_match(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(adr, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) <= 1000.0 THEN 'High value (500–1k)' ELSE 'Premium (1K+)' END AS adr_group,
  CASE WHEN abs(CASE WHEN regexp_full_match(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'Unknown' WHEN abs(CASE WHEN regexp_full_match(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) <= 3.0 THEN 'Low cancellation (≤3)' WHEN abs(CASE WHEN regexp_full_match(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) <= 7.0 THEN 'Medium cancellation (4–7)' WHEN abs(CASE WHEN regexp_full_match(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(previous_cancellations, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) <= 10.0 THEN 'High cancellation (7–10)' ELSE 'Very high cancellation (10+)' END AS previous_cancellations_group,
  CASE WHEN abs(CASE WHEN regexp_full_match(regexp_replace(days_in_waiting_list, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(days_in_waiting_list, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'Unknown' WHEN abs(CASE WHEN regexp_full_match(regexp_replace(days_in_waiting_list, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(days_in_waiting_list, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) <= 7.0 THEN 'Short (0-7 days)' WHEN abs(CASE WHEN regexp_full_match(regexp_replace(days_in_waiting_list, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(days_in_waiting_list, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) <= 14.0 THEN 'Mid (8–14 days)' WHEN abs(CASE WHEN regexp_full_match(regexp_replace(days_in_waiting_list, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(days_in_waiting_list, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) <= 30.0 THEN 'Long (15–30 days)' ELSE 'Extreme Long (30+ days)' END AS days_in_waiting_list_group
FROM bookings
