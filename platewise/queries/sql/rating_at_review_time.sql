SELECT review.place_id, author_name, reviewed_at, review.rating AS review_rating,
    snapshot_ts, seen.rating AS listing_rating
FROM {{_dated_reviews}} AS review
ASOF LEFT JOIN {{_counted_observations}} AS seen
    ON seen.place_id = review.place_id AND reviewed_at >= snapshot_ts
WHERE review.place_id IS NOT NULL
