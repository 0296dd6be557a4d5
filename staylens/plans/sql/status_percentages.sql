-- Status percentages per score row, explicit status and flag overriding.
WITH q AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id),
s AS (SELECT request_id, CASE WHEN lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IS NULL OR lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('nan', 'none', 'null', '') THEN 'unknown' WHEN lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('canceled', 'cancelled') THEN 'canceled' WHEN lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('check-out', 'checkout', 'check out') THEN 'check-out' WHEN lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('no-show', 'noshow', 'no show') THEN 'no-show' ELSE lower(regexp_replace(reservation_status, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END AS reservation_status, least(greatest(coalesce(CASE WHEN lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('yes', 'true') THEN 1.0 WHEN lower(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('no', 'false') THEN 0.0 ELSE CASE WHEN regexp_full_match(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(is_canceled, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END END, 0.0), 0.0), 1.0) AS f FROM q),
ns AS (SELECT request_id, reservation_status,
  CASE WHEN reservation_status = 'canceled' THEN 1.0 WHEN reservation_status IN ('check-out', 'no-show') THEN 0.0 ELSE f END AS is_canceled FROM s),
p AS (SELECT r.request_id, r.model, ns.reservation_status AS st, ns.is_canceled AS ic,
  100.0 * coalesce(r.status_probs[list_position(r.status_classes, 'canceled')], 0.0) AS pc,
  100.0 * coalesce(r.status_probs[list_position(r.status_classes, 'check-out')], 0.0) AS po,
  100.0 * coalesce(r.status_probs[list_position(r.status_classes, 'no-show')], 0.0) AS pn
  FROM request_scores r JOIN ns ON r.request_id = ns.request_id),
o AS (SELECT request_id, model,
  CASE WHEN ic >= 1 THEN 100.0 WHEN st IN ('canceled', 'check-out', 'no-show') THEN CASE WHEN st = 'canceled' THEN 100.0 ELSE 0.0 END
       WHEN pc + po + pn > 0 THEN pc * 100.0 / (pc + po + pn) ELSE 0.0 END AS c,
  CASE WHEN ic >= 1 THEN 0.0 WHEN st IN ('canceled', 'check-out', 'no-show') THEN CASE WHEN st = 'check-out' THEN 100.0 ELSE 0.0 END
       WHEN pc + po + pn > 0 THEN po * 100.0 / (pc + po + pn) ELSE 0.0 END AS o,
  CASE WHEN ic >= 1 THEN 0.0 WHEN st IN ('canceled', 'check-out', 'no-show') THEN CASE WHEN st = 'no-show' THEN 100.0 ELSE 0.0 END
       WHEN pc + po + pn > 0 THEN pn * 100.0 / (pc + po + pn) ELSE 0.0 END AS n FROM p)
SELECT request_id, model, round(c, 1) AS prob_canceled, round(o, 1) AS prob_check_out, round(n, 1) AS prob_no_show FROM o
