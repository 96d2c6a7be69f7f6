WITH stats AS (
    SELECT city AS review_city, restaurant_name, count(rating) AS rated, count(*) FILTER (rating >= 4) AS liked
    FROM raw_reviews
    GROUP BY ALL
), matched AS (
    SELECT *
    FROM raw_restaurants LEFT JOIN stats ON review_city = city AND restaurant_name IS NOT DISTINCT FROM name
)
SELECT * EXCLUDE (place_id) FROM {{_fallback_scores}}
