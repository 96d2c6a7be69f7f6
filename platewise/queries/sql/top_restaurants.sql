SELECT
    row_number() OVER (
        ORDER BY [quality_score, rating, positive_sentiment_pct] DESC,
            place_id, restaurant_name, formatted_address, city
    )::INT AS position,
    city, place_id, restaurant_name, formatted_address, quality_score, rating, positive_sentiment_pct
FROM {{mart_top_restaurants}}
QUALIFY position <= 10
