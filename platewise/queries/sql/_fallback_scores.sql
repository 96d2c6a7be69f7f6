-- Scores for `matched` listings, which carry the counts `rated` and `liked` of their reviews.
WITH metrics AS (
    SELECT city, place_id, name, if(isnan(rating), NULL, rating) AS rating,
        coalesce(rated, 0) AS reviews_collected,
        coalesce(round_even(liked * 100 / nullif(rated, 0) * 10, 0) / 10, 0) AS positive_sentiment_pct
    FROM matched
)
SELECT * REPLACE (round_even(quality_score * 10, 0) / 10 AS quality_score) FROM {{_verdicts}}
