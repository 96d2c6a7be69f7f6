SELECT collector, city, snapshot_ts, request_id, pos,
    review ->> 'id' AS id,
    (review ->> 'rating')::INT AS rating,
    review ->> 'text' AS text,
    review ->> 'time_created' AS time_created,
    review ->> 'url' AS url,
    review ->> '$.user.id' AS user_id
FROM (
    SELECT *, generate_subscripts(reviews, 1)::INT AS pos, unnest(reviews) AS review
    FROM (SELECT *, doc -> '$.reviews[*]' AS reviews FROM {{_good_answers}} WHERE endpoint = 'business_reviews')
)
