-- Reviews per issue category, overall and among bad reviews.
WITH r AS (SELECT DISTINCT * FROM reviews),
c AS (SELECT CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END) IN (0,1,2,3,4,5,6) THEN CAST(CASE WHEN regexp_full_match(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rating, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS rating, regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(comments, '')), 'ðÿ[^\s\x{0b}\x{85}\pZ]*', ' ', 'g'), '[^a-z0-9\s\x{0b}\x{85}\pZ]', ' ', 'g'), '[\s\x{0b}\x{85}\pZ]+', ' ', 'g'), '^ | $', '', 'g') AS cleaned FROM r),
t AS (SELECT rating, list_filter([CASE WHEN contains(cleaned, 'dirty') OR contains(cleaned, 'unclean') OR contains(cleaned, 'not clean') OR contains(cleaned, 'cleanliness') OR contains(cleaned, 'dust') OR contains(cleaned, 'stain') OR contains(cleaned, 'smell') OR contains(cleaned, 'odor') OR contains(cleaned, 'odour') OR contains(cleaned, 'mold') OR contains(cleaned, 'mould') OR contains(cleaned, 'hair') OR contains(cleaned, 'bed sheet') OR contains(cleaned, 'bedsheet') OR contains(cleaned, 'towel') THEN 'Room Cleanliness Issue' END, CASE WHEN contains(cleaned, 'broken') OR contains(cleaned, 'damaged') OR contains(cleaned, 'not working') OR contains(cleaned, 'does not work') OR contains(cleaned, 'did not work') OR contains(cleaned, 'air conditioning') OR contains(cleaned, 'aircon') OR contains(cleaned, 'a c') OR contains(cleaned, 'ac not') OR contains(cleaned, 'shower') OR contains(cleaned, 'water pressure') OR contains(cleaned, 'hot water') OR contains(cleaned, 'toilet') OR contains(cleaned, 'bathroom') OR contains(cleaned, 'leak') OR contains(cleaned, 'maintenance') OR contains(cleaned, 'light not') OR contains(cleaned, 'tv not') OR contains(cleaned, 'television not') OR contains(cleaned, 'fridge not') OR contains(cleaned, 'refrigerator not') OR contains(cleaned, 'door lock') OR contains(cleaned, 'lock not') OR contains(cleaned, 'lift not') OR contains(cleaned, 'elevator not') THEN 'Room Condition / Maintenance Issue' END, CASE WHEN contains(cleaned, 'staff') OR contains(cleaned, 'reception') OR contains(cleaned, 'service') OR contains(cleaned, 'rude') OR contains(cleaned, 'unfriendly') OR contains(cleaned, 'unprofessional') OR contains(cleaned, 'attitude') OR contains(cleaned, 'helpful') OR contains(cleaned, 'waiter') OR contains(cleaned, 'manager') OR contains(cleaned, 'front desk') THEN 'Staff / Service Issue' END, CASE WHEN contains(cleaned, 'check in') OR contains(cleaned, 'checkin') OR contains(cleaned, 'check out') OR contains(cleaned, 'checkout') OR contains(cleaned, 'waiting to check') OR contains(cleaned, 'long wait') OR contains(cleaned, 'waited') OR contains(cleaned, 'queue') OR contains(cleaned, 'early check') OR contains(cleaned, 'late check') THEN 'Check-in / Check-out Issue' END, CASE WHEN contains(cleaned, 'booking') OR contains(cleaned, 'booked') OR contains(cleaned, 'reservation') OR contains(cleaned, 'reserved') OR contains(cleaned, 'wrong room') OR contains(cleaned, 'room not available') OR contains(cleaned, 'confirmation') OR contains(cleaned, 'cancelled') OR contains(cleaned, 'canceled') THEN 'Booking / Reservation Issue' END, CASE WHEN contains(cleaned, 'location') OR contains(cleaned, 'far from') OR contains(cleaned, 'too far') OR contains(cleaned, 'near') OR contains(cleaned, 'transport') OR contains(cleaned, 'train station') OR contains(cleaned, 'subway') OR contains(cleaned, 'mrt') OR contains(cleaned, 'bus') OR contains(cleaned, 'airport') THEN 'Location Issue' END, CASE WHEN contains(cleaned, 'facility') OR contains(cleaned, 'facilities') OR contains(cleaned, 'amenities') OR contains(cleaned, 'amenity') OR contains(cleaned, 'pool') OR contains(cleaned, 'gym') OR contains(cleaned, 'fitness') OR contains(cleaned, 'spa') OR contains(cleaned, 'sauna') OR contains(cleaned, 'parking') OR contains(cleaned, 'wifi') OR contains(cleaned, 'internet') OR contains(cleaned, 'elevator') OR contains(cleaned, 'lift') THEN 'Facilities / Amenities Issue' END, CASE WHEN contains(cleaned, 'breakfast') OR contains(cleaned, 'food') OR contains(cleaned, 'restaurant') OR contains(cleaned, 'meal') OR contains(cleaned, 'dinner') OR contains(cleaned, 'lunch') OR contains(cleaned, 'buffet') OR contains(cleaned, 'coffee') THEN 'Food / Breakfast Issue' END, CASE WHEN contains(cleaned, 'noise') OR contains(cleaned, 'noisy') OR contains(cleaned, 'loud') OR contains(cleaned, 'disturbance') OR contains(cleaned, 'disturbed') OR contains(cleaned, 'music') OR contains(cleaned, 'party') OR contains(cleaned, 'construction') OR contains(cleaned, 'thin walls') OR contains(cleaned, 'neighbour') OR contains(cleaned, 'neighbor') THEN 'Noise / Disturbance Issue' END, CASE WHEN contains(cleaned, 'bed') OR contains(cleaned, 'mattress') OR contains(cleaned, 'pillow') OR contains(cleaned, 'sleep') OR contains(cleaned, 'room too small') OR contains(cleaned, 'small room') OR contains(cleaned, 'cramped') OR contains(cleaned, 'comfort') THEN 'Bed / Comfort Issue' END, CASE WHEN contains(cleaned, 'expensive') OR contains(cleaned, 'price') OR contains(cleaned, 'value') OR contains(cleaned, 'not worth') OR contains(cleaned, 'worth the money') OR contains(cleaned, 'cost') OR contains(cleaned, 'cheap') THEN 'Value for Money Issue' END], lambda x: x IS NOT NULL) AS tags FROM c),
e AS (SELECT rating, unnest(CASE WHEN len(tags) > 0 THEN tags ELSE ['Other / Acceptable Stay'] END) AS issue FROM t)
SELECT issue, CAST(count(*) AS BIGINT) AS mentions, CAST(count(*) FILTER (WHERE rating <= 2) AS BIGINT) AS bad_mentions
FROM e GROUP BY issue
