WITH answered AS (
    SELECT kept.*, doc -> '$.reviews[*]' AS reviews
    FROM {{collect_businesses}} AS kept
    JOIN {{_good_answers}} AS answers
        ON answers.collector = 'business' AND answers.endpoint = 'business_reviews' AND answers.city = run_city
        AND answers.snapshot_ts = kept.snapshot_ts AND answers.request_id = kept.id
    WHERE kept.id <> ''
)
SELECT run_city, snapshot_ts, seq, review_pos,
    coalesce(review ->> 'id', '') AS review_id,
    id AS business_id,
    name AS business_name,
    coalesce(review ->> 'text', '') AS text,
    coalesce((review ->> 'rating')::INT, 0) AS rating,
    coalesce(review ->> 'time_created', '') AS time_created,
    coalesce(review ->> 'url', '') AS url,
    coalesce(review ->> '$.user.id', '') AS user_id,
    coalesce(review ->> '$.user.name', '') AS user_name,
    coalesce((review ->> '$.user.review_count')::INT, 0) AS user_review_count,
    collected_at
FROM (SELECT *, generate_subscripts(reviews, 1)::INT AS review_pos, unnest(reviews) AS review FROM answered)
