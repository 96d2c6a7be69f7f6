WITH mart AS (
    SELECT rating_category AS category, restaurant_tier AS tier, rating, count(*) AS restaurants
    FROM {{mart_top_restaurants}}
    GROUP BY ALL
), categories AS (
    SELECT 'All' AS rating_category UNION SELECT category FROM mart
), with_tiers AS (
    SELECT *, unnest((SELECT list_concat(['All'], list(DISTINCT tier)) FROM mart)) AS restaurant_tier
    FROM categories
), choices AS (
    SELECT *, unnest(range(51))::INT AS min_rating_tenths FROM with_tiers
)
SELECT choices.*,
    coalesce(sum(restaurants), 0)::BIGINT AS shown,
    (SELECT coalesce(sum(restaurants), 0) FROM mart)::BIGINT AS total
FROM choices
LEFT JOIN mart ON rating_category IN ('All', category) AND restaurant_tier IN ('All', tier)
    AND rating >= min_rating_tenths / 10
GROUP BY rating_category, restaurant_tier, min_rating_tenths
