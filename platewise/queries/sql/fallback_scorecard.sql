WITH stats AS (
    SELECT coalesce('id ' || place_id, 'city ' || city) AS owner,
        count(rating) AS rated, count(*) FILTER (rating >= 4) AS liked
    FROM raw_reviews
    GROUP BY ALL
), matched AS (
    SELECT * FROM raw_restaurants LEFT JOIN stats ON owner = coalesce('id ' || place_id, 'city ' || city)
)
SELECT * FROM {{_fallback_scores}}
