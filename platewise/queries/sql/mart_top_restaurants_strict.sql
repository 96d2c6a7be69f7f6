WITH listings AS {{stg_restaurants_strict}}, reviews AS {{stg_reviews_strict}}, metrics AS {{_metrics_of_staged}}
SELECT * REPLACE (round(quality_score * 10) / 10 AS quality_score) FROM {{_verdicts}}
