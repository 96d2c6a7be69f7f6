SELECT city, snapshot_ts, query_idx, pos, review_pos, place_id,
    details ->> 'name' AS restaurant_name,
    review ->> 'author_name' AS author_name,
    (review ->> 'rating')::INT AS rating,
    review ->> 'text' AS text,
    (review ->> 'time')::BIGINT AS time,
    review ->> 'relative_time_description' AS relative_time_description,
    'places_diverse' AS data_source,
    collected_at
FROM (
    SELECT *, generate_subscripts(reviews, 1)::INT AS review_pos, unnest(reviews) AS review
    FROM (SELECT *, details -> '$.reviews[*]' AS reviews FROM {{_diverse_places}})
)
