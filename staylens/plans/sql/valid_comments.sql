-- Comments usable as feedback examples.
SELECT review_id, comments,
  coalesce(length(regexp_replace(comments, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) >= 5
    AND length(regexp_replace(comments, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) - length(replace(regexp_replace(comments, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), ' ', '')) >= 2
    AND lower(regexp_replace(comments, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) NOT IN ('nan', 'none', 'null', ''), false) AS is_valid
FROM reviews
