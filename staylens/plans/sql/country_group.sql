-- Canonical country and its region.
SELECT booking_id, source_db, CASE WHEN lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', '-', '') THEN NULL ELSE CASE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'singapore' THEN 'sgp' WHEN 'australia' THEN 'aus' WHEN 'indonesia' THEN 'idn' WHEN 'taiwan' THEN 'twn' WHEN 'china' THEN 'chn' WHEN 'united kingdom' THEN 'uk' WHEN 'south korea' THEN 'kor' WHEN 'philippines' THEN 'phl' WHEN 'hong kong' THEN 'hk' WHEN 'new zealand' THEN 'nzl' WHEN 'thailand' THEN 'tha' WHEN 'myanmar' THEN 'mmr' WHEN 'united states' THEN 'usa' WHEN 'vietnam' THEN 'vnm' WHEN 'japan' THEN 'jpn' WHEN 'malaysia' THEN 'mys' WHEN 'india' THEN 'ind' WHEN 'hkg' THEN 'hk' ELSE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END AS country, CASE WHEN CASE WHEN lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', '-', '') THEN NULL ELSE CASE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'singapore' THEN 'sgp' WHEN 'australia' THEN 'aus' WHEN 'indonesia' THEN 'idn' WHEN 'taiwan' THEN 'twn' WHEN 'china' THEN 'chn' WHEN 'united kingdom' THEN 'uk' WHEN 'south korea' THEN 'kor' WHEN 'philippines' THEN 'phl' WHEN 'hong kong' THEN 'hk' WHEN 'new zealand' THEN 'nzl' WHEN 'thailand' THEN 'tha' WHEN 'myanmar' THEN 'mmr' WHEN 'united states' THEN 'usa' WHEN 'vietnam' THEN 'vnm' WHEN 'japan' THEN 'jpn' WHEN 'malaysia' THEN 'mys' WHEN 'india' THEN 'ind' WHEN 'hkg' THEN 'hk' ELSE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END IN ('sgp') THEN 'local' WHEN CASE WHEN lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', '-', '') THEN NULL ELSE CASE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'singapore' THEN 'sgp' WHEN 'australia' THEN 'aus' WHEN 'indonesia' THEN 'idn' WHEN 'taiwan' THEN 'twn' WHEN 'china' THEN 'chn' WHEN 'united kingdom' THEN 'uk' WHEN 'south korea' THEN 'kor' WHEN 'philippines' THEN 'phl' WHEN 'hong kong' THEN 'hk' WHEN 'new zealand' THEN 'nzl' WHEN 'thailand' THEN 'tha' WHEN 'myanmar' THEN 'mmr' WHEN 'united states' THEN 'usa' WHEN 'vietnam' THEN 'vnm' WHEN 'japan' THEN 'jpn' WHEN 'malaysia' THEN 'mys' WHEN 'india' THEN 'ind' WHEN 'hkg' THEN 'hk' ELSE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END IN ('idn', 'ind', 'phl', 'mys', 'tha', 'mmr', 'vnm') THEN 'southeast_asia' WHEN CASE WHEN lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', '-', '') THEN NULL ELSE CASE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'singapore' THEN 'sgp' WHEN 'australia' THEN 'aus' WHEN 'indonesia' THEN 'idn' WHEN 'taiwan' THEN 'twn' WHEN 'china' THEN 'chn' WHEN 'united kingdom' THEN 'uk' WHEN 'south korea' THEN 'kor' WHEN 'philippines' THEN 'phl' WHEN 'hong kong' THEN 'hk' WHEN 'new zealand' THEN 'nzl' WHEN 'thailand' THEN 'tha' WHEN 'myanmar' THEN 'mmr' WHEN 'united states' THEN 'usa' WHEN 'vietnam' THEN 'vnm' WHEN 'japan' THEN 'jpn' WHEN 'malaysia' THEN 'mys' WHEN 'india' THEN 'ind' WHEN 'hkg' THEN 'hk' ELSE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END IN ('chn', 'hkg', 'twn', 'jpn', 'hk', 'kor') THEN 'north_asia' WHEN CASE WHEN lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', '-', '') THEN NULL ELSE CASE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'singapore' THEN 'sgp' WHEN 'australia' THEN 'aus' WHEN 'indonesia' THEN 'idn' WHEN 'taiwan' THEN 'twn' WHEN 'china' THEN 'chn' WHEN 'united kingdom' THEN 'uk' WHEN 'south korea' THEN 'kor' WHEN 'philippines' THEN 'phl' WHEN 'hong kong' THEN 'hk' WHEN 'new zealand' THEN 'nzl' WHEN 'thailand' THEN 'tha' WHEN 'myanmar' THEN 'mmr' WHEN 'united states' THEN 'usa' WHEN 'vietnam' THEN 'vnm' WHEN 'japan' THEN 'jpn' WHEN 'malaysia' THEN 'mys' WHEN 'india' THEN 'ind' WHEN 'hkg' THEN 'hk' ELSE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END IN ('aus', 'nzl') THEN 'oceania' WHEN CASE WHEN lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', '-', '') THEN NULL ELSE CASE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'singapore' THEN 'sgp' WHEN 'australia' THEN 'aus' WHEN 'indonesia' THEN 'idn' WHEN 'taiwan' THEN 'twn' WHEN 'china' THEN 'chn' WHEN 'united kingdom' THEN 'uk' WHEN 'south korea' THEN 'kor' WHEN 'philippines' THEN 'phl' WHEN 'hong kong' THEN 'hk' WHEN 'new zealand' THEN 'nzl' WHEN 'thailand' THEN 'tha' WHEN 'myanmar' THEN 'mmr' WHEN 'united states' THEN 'usa' WHEN 'vietnam' THEN 'vnm' WHEN 'japan' THEN 'jpn' WHEN 'malaysia' THEN 'mys' WHEN 'india' THEN 'ind' WHEN 'hkg' THEN 'hk' ELSE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END IN ('usa') THEN 'America' WHEN CASE WHEN lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) IN ('unknown', '-', '') THEN NULL ELSE CASE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) WHEN 'singapore' THEN 'sgp' WHEN 'australia' THEN 'aus' WHEN 'indonesia' THEN 'idn' WHEN 'taiwan' THEN 'twn' WHEN 'china' THEN 'chn' WHEN 'united kingdom' THEN 'uk' WHEN 'south korea' THEN 'kor' WHEN 'philippines' THEN 'phl' WHEN 'hong kong' THEN 'hk' WHEN 'new zealand' THEN 'nzl' WHEN 'thailand' THEN 'tha' WHEN 'myanmar' THEN 'mmr' WHEN 'united states' THEN 'usa' WHEN 'vietnam' THEN 'vnm' WHEN 'japan' THEN 'jpn' WHEN 'malaysia' THEN 'mys' WHEN 'india' THEN 'ind' WHEN 'hkg' THEN 'hk' ELSE lower(regexp_replace(country, '^[\s\x{0b}\x{85}\pZ]+|[\s\x{0b}\x{85}\pZ]+$', '', 'g')) END END IN ('gbr', 'uk') THEN 'Europe' ELSE 'others' END AS country_group FROM bookings
