SELECT ['city_tier', 'city', 'tier', 'all'][1 + grouping(city, restaurant_tier)] AS level,
    city, restaurant_tier,
    count(*) AS restaurants,
    sum(reviews_collected)::BIGINT AS reviews,
    count(*) FILTER (recommendation = 'Highly Recommended') AS highly_recommended,
    avg(rating) AS avg_rating,
    avg(positive_sentiment_pct) AS avg_positive_pct,
    avg(quality_score) AS avg_quality_score
FROM {{mart_top_restaurants}}
GROUP BY CUBE (city, restaurant_tier)
HAVING count(*) > 0
