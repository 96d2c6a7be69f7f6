WITH suite AS (
    SELECT table_name, check_name, unnest(string_split(column_names, ' ')) AS column_name
    FROM (VALUES
        ('stg_restaurants', 'not_null', 'place_id restaurant_name rating total_reviews_count'),
        ('stg_restaurants', 'unique', 'place_id'),
        ('stg_restaurants', 'unique_combination', 'place_id+data_source'),
        ('stg_restaurants', 'integer_type', 'total_reviews_count'),
        ('stg_restaurants', 'between', 'latitude longitude'),
        ('stg_reviews', 'not_null', 'place_id rating sentiment_category sentiment_simple review_length'),
        ('stg_reviews', 'unique_combination', 'place_id+author_name+review_text+review_timestamp'),
        ('stg_reviews', 'relationship', 'place_id'),
        ('stg_reviews', 'accepted_values', 'rating sentiment_category sentiment_simple'),
        ('stg_reviews', 'integer_type', 'review_length'),
        ('mart_top_restaurants', 'not_null', 'place_id restaurant_name rating quality_score'),
        ('mart_top_restaurants', 'not_null', 'positive_sentiment_pct negative_sentiment_pct'),
        ('mart_top_restaurants', 'not_null', 'restaurant_tier recommendation'),
        ('mart_top_restaurants', 'unique', 'place_id'),
        ('mart_top_restaurants', 'unique_combination', 'place_id'),
        ('mart_top_restaurants', 'between', 'rating quality_score positive_sentiment_pct negative_sentiment_pct'),
        ('mart_top_restaurants', 'accepted_values', 'restaurant_tier recommendation')
    ) AS declared (table_name, check_name, column_names)
)
SELECT table_name, check_name, column_name, count(n_rows) AS failures, if(failures = 0, 'pass', 'fail') AS status
FROM suite LEFT JOIN {{store_failures}} AS found USING (table_name, check_name, column_name)
GROUP BY table_name, check_name, column_name
