SELECT rank() OVER (ORDER BY [quality_score, rating, positive_sentiment_pct] DESC) AS overall_rank,
    city, place_id, restaurant_name, formatted_address, quality_score, rating, positive_sentiment_pct
FROM {{mart_top_restaurants}}
