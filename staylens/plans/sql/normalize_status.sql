-- Folded reservation status and an agreeing cancel flag per request.
WITH q AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id),
s AS (SELECT request_id, CASE WHEN lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IS NULL OR lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('nan', 'none', 'null', '') THEN 'unknown' WHEN lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('canceled', 'cancelled') THEN 'canceled' WHEN lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('check-out', 'checkout', 'check out') THEN 'check-out' WHEN lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('no-show', 'noshow', 'no show') THEN 'no-show' ELSE lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END AS reservation_status, least(greatest(coalesce(CASE WHEN lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('yes', 'true') THEN 1.0 WHEN lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('no', 'false') THEN 0.0 ELSE CASE WHEN regexp_full_match(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END END, 0.0), 0.0), 1.0) AS f FROM q),
ns AS (SELECT request_id, reservation_status,
  CASE WHEN reservation_status = 'canceled' THEN 1.0 WHEN reservation_status IN ('check-out', 'no-show') THEN 0.0 ELSE f END AS is_canceled FROM s)
SELECT * FROM ns
