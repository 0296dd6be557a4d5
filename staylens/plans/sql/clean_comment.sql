-- Matching form of each review comment.
SELECT review_id, comments, regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(comments, '')), 'ðÿ[^\s\x{0b}\x{85}\pZ]*', ' ', 'g'), '[^a-z0-9\s\x{0b}\x{85}\pZ]', ' ', 'g'), '[\s\x{0b}\x{85}\pZ]+', ' ', 'g'), '^ | $', '', 'g') AS cleaned FROM reviews
