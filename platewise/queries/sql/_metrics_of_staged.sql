-- The review figures of staged `listings` and `reviews`, from every matching pair of rows.
WITH pairs AS (
    SELECT listings.*, reviews AS review FROM listings JOIN reviews USING (place_id)
    UNION ALL
    SELECT listings.*, reviews
    FROM listings JOIN reviews USING (city, restaurant_name)
    WHERE coalesce(listings.place_id, reviews.place_id) IS NULL
    UNION ALL
    SELECT *, NULL FROM listings
), counted AS (
    SELECT city, place_id, restaurant_name, rating, total_reviews_count, rating_category, price_category,
        formatted_address, latitude, longitude, website, formatted_phone_number, business_category,
        popularity_level, is_highly_rated,
        count(review.rating) AS reviews_collected,
        round(sum(review.rating) / count(review.rating) * 100) / 100 AS avg_review_rating,
        count(*) FILTER (review.rating >= 4) AS positive_sentiment_pct,
        count(*) FILTER (review.rating <= 2) AS negative_sentiment_pct,
        count(*) FILTER (review.is_detailed_review) AS detailed_reviews_pct,
        count(*) FILTER (review.mentions_service) AS service_mentions,
        count(*) FILTER (review.mentions_food) AS food_mentions,
        count(*) FILTER (review.contains_positive_keywords) AS positive_keywords_count,
        count(*) FILTER (review.contains_negative_keywords) AS negative_keywords_count
    FROM pairs
    GROUP BY ALL
)
SELECT * REPLACE (
    round(positive_sentiment_pct * 100 / greatest(reviews_collected, 1) * 10) / 10 AS positive_sentiment_pct,
    round(negative_sentiment_pct * 100 / greatest(reviews_collected, 1) * 10) / 10 AS negative_sentiment_pct,
    round(detailed_reviews_pct * 100 / greatest(reviews_collected, 1) * 10) / 10 AS detailed_reviews_pct
)
FROM counted
