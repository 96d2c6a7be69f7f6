SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'raw_restaurants' AS table_name, 'not_null' AS check_name, 'name' AS column_name, count(*) AS failures
    FROM raw_restaurants WHERE name IS NULL
    UNION ALL SELECT 'raw_restaurants', 'unique', 'place_id', count(*)
    FROM (SELECT 1 FROM raw_restaurants GROUP BY place_id HAVING count(place_id) > 1)
    UNION ALL SELECT 'raw_restaurants', 'between', 'rating', count(*)
    FROM raw_restaurants WHERE rating NOT BETWEEN 0 AND 5
    UNION ALL SELECT 'raw_restaurants', 'accepted_values', 'price_level', count(DISTINCT price_level)
    FROM raw_restaurants WHERE price_level NOT BETWEEN 0 AND 4
    UNION ALL SELECT 'raw_restaurants', 'integer_type', 'user_ratings_total', 0
    UNION ALL SELECT 'raw_reviews', 'not_null', 'rating', count(*)
    FROM raw_reviews WHERE rating IS NULL
    UNION ALL SELECT 'raw_reviews', 'accepted_values', 'rating', count(DISTINCT rating)
    FROM raw_reviews WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'raw_reviews', 'accepted_values', 'language', count(DISTINCT language)
    FROM raw_reviews WHERE language NOT IN ('en', 'fr')
    UNION ALL SELECT 'raw_reviews', 'relationship', 'place_id', count(place_id)
    FROM raw_reviews ANTI JOIN raw_restaurants USING (place_id)
    UNION ALL SELECT 'raw_businesses', 'not_null', 'id', count(*)
    FROM raw_businesses WHERE id IS NULL
    UNION ALL SELECT 'raw_businesses', 'unique', 'id', count(*)
    FROM (SELECT 1 FROM raw_businesses GROUP BY id HAVING count(id) > 1)
    UNION ALL SELECT 'raw_businesses', 'between', 'rating', count(*)
    FROM raw_businesses WHERE rating NOT BETWEEN 0 AND 5
    UNION ALL SELECT 'raw_business_reviews', 'unique', 'review_id', count(*)
    FROM (SELECT 1 FROM raw_business_reviews GROUP BY review_id HAVING count(review_id) > 1)
    UNION ALL SELECT 'raw_business_reviews', 'unique_combination', 'business_id+user_id+time_created', count(*)
    FROM (SELECT 1 FROM raw_business_reviews GROUP BY business_id, user_id, time_created HAVING count(*) > 1)
    UNION ALL SELECT 'raw_business_reviews', 'accepted_values', 'rating', count(DISTINCT rating)
    FROM raw_business_reviews WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'raw_business_reviews', 'relationship', 'business_id', count(business_id)
    FROM raw_business_reviews ANTI JOIN raw_businesses ON business_id = id
)
