-- Kept hits in which every field of their details has replaced the hit's own.
SELECT kept.city, kept.snapshot_ts, seq, details IS NOT NULL AS has_details,
    coalesce(details ->> 'place_id', hit ->> 'place_id') AS place_id,
    coalesce(details ->> 'name', hit ->> 'name', '') AS name,
    coalesce(details ->> 'rating', hit ->> 'rating', '0')::DOUBLE AS rating,
    coalesce(details ->> 'user_ratings_total', hit ->> 'user_ratings_total', '0')::INT AS user_ratings_total,
    coalesce(details ->> 'price_level', hit ->> 'price_level')::INT AS price_level,
    coalesce(details ->> 'formatted_address', hit ->> 'formatted_address', '') AS formatted_address,
    coalesce(details ->> 'formatted_phone_number', hit ->> 'formatted_phone_number', '') AS formatted_phone_number,
    coalesce(details ->> 'website', hit ->> 'website', '') AS website,
    coalesce(details ->> 'types', hit ->> 'types', '[]') ->> '$[*]' AS type_list,
    coalesce(details ->> 'geometry', hit ->> 'geometry') AS shape,
    coalesce(details ->> 'opening_hours', hit ->> 'opening_hours', '{}') ->> '$.weekday_text[*]' AS weekdays,
    coalesce(details ->> 'reviews', hit ->> 'reviews', '[]') -> '$[*]' AS reviews,
    strftime(kept.snapshot_ts, '%Y-%m-%dT%H:%M:%S') AS collected_at
FROM {{_standard_hits}} AS kept
LEFT JOIN {{_details}} AS answers
    ON answers.collector = 'standard' AND answers.city = kept.city
    AND answers.snapshot_ts = kept.snapshot_ts AND answers.request_id = kept.place_id
