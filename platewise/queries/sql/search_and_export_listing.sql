SELECT city, restaurant_name AS restaurant, rating, quality_score, positive_sentiment_pct,
    reviews_collected AS review_count, recommendation
FROM {{mart_top_restaurants}}
WHERE rating >= 0 AND contains(lower(restaurant_name), 'café')
