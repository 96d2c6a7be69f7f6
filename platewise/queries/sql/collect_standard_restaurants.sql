SELECT city, snapshot_ts, seq, place_id, name, rating, user_ratings_total, price_level,
    formatted_address, formatted_phone_number, website,
    coalesce(array_to_string(type_list, ', '), '') AS types,
    coalesce(type_list[1], '') AS primary_type,
    (shape ->> '$.location.lat')::DOUBLE AS latitude,
    (shape ->> '$.location.lng')::DOUBLE AS longitude,
    concat('[', array_to_string(['''' || hours || '''' FOR hours IN weekdays], ', '), ']') AS opening_hours,
    collected_at,
    'places' AS data_source
FROM {{_standard_places}}
