SELECT collector, city, snapshot_ts, query_idx, page, pos,
    hit ->> 'place_id' AS place_id,
    hit ->> 'name' AS name,
    (hit ->> 'rating')::DOUBLE AS rating,
    (hit ->> 'user_ratings_total')::INT AS user_ratings_total,
    (hit ->> 'price_level')::INT AS price_level,
    hit ->> 'formatted_address' AS formatted_address,
    (hit ->> '$.geometry.location.lat')::DOUBLE AS latitude,
    (hit ->> '$.geometry.location.lng')::DOUBLE AS longitude
FROM {{_hits}}
WHERE endpoint = 'place_search'
