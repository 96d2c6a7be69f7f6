SELECT city, snapshot_ts, seq, review_pos, place_id, name AS restaurant_name,
    coalesce(review ->> 'author_name', '') AS author_name,
    coalesce(review ->> 'author_url', '') AS author_url,
    coalesce(review ->> 'language', '') AS language,
    coalesce(review ->> 'profile_photo_url', '') AS profile_photo_url,
    coalesce((review ->> 'rating')::INT, 0) AS rating,
    coalesce(review ->> 'relative_time_description', '') AS relative_time_description,
    coalesce(review ->> 'text', '') AS text,
    coalesce((review ->> 'time')::BIGINT, 0) AS time,
    collected_at,
    'places' AS data_source
FROM (
    SELECT *, generate_subscripts(reviews, 1)::INT AS review_pos, unnest(reviews) AS review
    FROM {{_standard_places}}
)
