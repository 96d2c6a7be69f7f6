SELECT review_length_category, sentiment_simple,
    count(*) AS reviews,
    avg(review_length) AS avg_length,
    max(review_length) AS max_length,
    count(*) FILTER (is_detailed_review) AS detailed_reviews,
    count(*) / sum(count(*)) OVER (PARTITION BY sentiment_simple) AS share_of_sentiment
FROM {{stg_reviews}}
GROUP BY review_length_category, sentiment_simple
