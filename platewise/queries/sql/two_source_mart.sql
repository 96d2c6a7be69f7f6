SELECT source, city, place_id, restaurant_name, rating, total_reviews_count, price_category, reviews_collected,
    avg_review_rating, positive_sentiment_pct, quality_score, restaurant_tier, recommendation
FROM (
    SELECT 'places' AS source, * FROM {{mart_top_restaurants}}
    UNION ALL (
        WITH raw_restaurants AS (
            SELECT *, id AS place_id, review_count AS user_ratings_total, length(price)::INT AS price_level,
                address AS formatted_address, 'restaurant' AS types, '' AS formatted_phone_number, '' AS website,
                '' AS primary_type, '' AS opening_hours, '' AS data_source
            FROM raw_businesses
            WHERE id <> ''
        ), raw_reviews AS (
            SELECT *, business_id AS place_id, '' AS city, '' AS restaurant_name, '' AS author_name, 0 AS time,
                '' AS relative_time_description, '' AS data_source
            FROM raw_business_reviews
        )
        SELECT 'business', * FROM {{mart_top_restaurants}}
    )
)
