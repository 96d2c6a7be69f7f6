SELECT city, snapshot_ts, query_idx, pos, place_id,
    details ->> 'name' AS name,
    (details ->> 'rating')::DOUBLE AS rating,
    coalesce((details ->> 'user_ratings_total')::INT, 0) AS user_ratings_total,
    details ->> 'formatted_address' AS formatted_address,
    (details ->> '$.geometry.location.lat')::DOUBLE AS latitude,
    (details ->> '$.geometry.location.lng')::DOUBLE AS longitude,
    coalesce(array_to_string(details ->> '$.types[*]', ', '), '') AS types,
    (details ->> 'price_level')::INT AS price_level,
    details ->> 'formatted_phone_number' AS formatted_phone_number,
    details ->> 'website' AS website,
    search_strategy, expected_rating_range, collected_at, 'places_diverse' AS data_source
FROM {{_diverse_places}}
