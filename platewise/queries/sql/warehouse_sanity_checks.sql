SELECT *, if(restaurant_count = 0, 'failed', 'success') AS status
FROM (
    SELECT (SELECT count(*) FROM {{mart_top_restaurants}}) AS restaurant_count,
        count(*) AS reviews_checked,
        count(*) FILTER (rating <> 3 AND sentiment_simple <> if(rating > 3, 'Positive', 'Negative'))
            AS sentiment_consistency_issues
    FROM {{stg_reviews}}
)
