WITH metrics AS {{restaurant_review_metrics}}
SELECT * REPLACE (round(quality_score * 10) / 10 AS quality_score) FROM {{_verdicts}}
