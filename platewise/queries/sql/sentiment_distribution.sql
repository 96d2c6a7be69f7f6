SELECT sentiment_simple, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM {{stg_reviews}}
GROUP BY sentiment_simple
