-- The mart of one listing per cluster, its lead, and of all reviews under their cluster's id.
WITH clusters AS {{duplicate_listing_clusters}}, named AS (
    SELECT 'places:' || place_id AS listing, name, city, rating AS given, user_ratings_total AS given_votes
    FROM raw_restaurants
    UNION ALL
    SELECT 'business:' || id, name, city, rating, review_count FROM raw_businesses
), leads AS (
    SELECT *, coalesce(if(isnan(given), 0, given), 0) AS rating, coalesce(given_votes, 0) AS user_ratings_total
    FROM named JOIN clusters USING (listing)
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cluster_id ORDER BY user_ratings_total DESC, rating DESC, listing, name, city NULLS LAST
    ) = 1
), pooled AS (
    SELECT *
    FROM (
        SELECT 'places:' || place_id AS listing, rating, text FROM raw_reviews
        UNION ALL
        SELECT 'business:' || business_id, rating, text FROM raw_business_reviews
    ) JOIN clusters USING (listing)
    WHERE rating BETWEEN 1 AND 5
), scored AS (
    WITH raw_restaurants AS (
        SELECT *, cluster_id AS place_id, 0 AS price_level, '' AS formatted_address, '' AS types, 0.0 AS latitude,
            0.0 AS longitude, '' AS formatted_phone_number, '' AS website, '' AS primary_type, '' AS opening_hours,
            '' AS collected_at, '' AS data_source
        FROM leads
    ), raw_reviews AS (
        SELECT *, cluster_id AS place_id, '' AS city, '' AS restaurant_name, '' AS author_name, 0 AS time,
            '' AS relative_time_description, '' AS collected_at, '' AS data_source
        FROM pooled
    )
    SELECT * FROM {{mart_top_restaurants}}
)
SELECT cluster_id, cluster_size, listing AS lead_listing, restaurant_name, scored.city, scored.rating,
    total_reviews_count, reviews_collected,
    (SELECT count(*) FROM pooled WHERE pooled.cluster_id = leads.cluster_id AND pooled.listing LIKE 'business:%')
        AS business_reviews,
    avg_review_rating, positive_sentiment_pct, negative_sentiment_pct, detailed_reviews_pct, service_mentions,
    food_mentions, positive_keywords_count, negative_keywords_count, quality_score, restaurant_tier, recommendation
FROM leads JOIN scored ON place_id = cluster_id
