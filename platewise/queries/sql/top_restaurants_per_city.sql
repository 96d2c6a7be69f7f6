SELECT city,
    row_number() OVER (
        PARTITION BY city
        ORDER BY [quality_score, rating, positive_sentiment_pct] DESC, place_id, restaurant_name, formatted_address
    )::INT AS position,
    place_id, restaurant_name, formatted_address, quality_score, rating, positive_sentiment_pct
FROM {{mart_top_restaurants}}
QUALIFY position <= 10
