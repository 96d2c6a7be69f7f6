-- The rows of `metrics` with their unrounded score and both verdicts.
-- The two tables hold what each label demands; the most demanding one that is met applies.
WITH tiers (label, min_rating, min_positive_pct) AS (
    VALUES ('Premium', 4.5, 80), ('Excellent', 4.0, 70), ('Very Good', 3.5, 60), ('Good', 3.0, 0)
), recommendations (label, min_rating, min_positive_pct, min_reviews) AS (
    VALUES ('Highly Recommended', 4.0, 75, 3), ('Recommended', 3.5, 60, 0), ('Average', 3.0, 0, 0)
)
SELECT *,
    rating * 15 + least(positive_sentiment_pct / 4, 20) + if(reviews_collected >= 5, 5, 0) AS quality_score,
    coalesce((
        SELECT arg_max(label, min_rating) FROM tiers
        WHERE rating >= min_rating AND positive_sentiment_pct >= min_positive_pct
    ), 'Average') AS restaurant_tier,
    coalesce((
        SELECT arg_max(label, min_rating) FROM recommendations
        WHERE rating >= min_rating AND positive_sentiment_pct >= min_positive_pct AND reviews_collected >= min_reviews
    ), 'Not Recommended') AS recommendation
FROM metrics
