SELECT city, restaurant_name AS restaurant, rating, quality_score, positive_sentiment_pct,
    reviews_collected AS review_count, recommendation
FROM {{mart_top_restaurants}}
WHERE rating_category = 'Very Good' AND restaurant_tier = 'Excellent' AND rating >= 4.2
