SELECT collector, city, snapshot_ts, request_id, response_id,
    details ->> 'place_id' AS place_id,
    details ->> 'name' AS name,
    (details ->> 'rating')::DOUBLE AS rating,
    (details ->> 'user_ratings_total')::INT AS user_ratings_total,
    (details ->> 'price_level')::INT AS price_level,
    details ->> 'formatted_address' AS formatted_address,
    details ->> 'formatted_phone_number' AS formatted_phone_number,
    details ->> 'website' AS website,
    (details ->> '$.geometry.location.lat')::DOUBLE AS latitude,
    (details ->> '$.geometry.location.lng')::DOUBLE AS longitude,
    coalesce(json_array_length(details, 'reviews'), 0)::INT AS review_count
FROM {{_details}}
