WITH shown AS {{fallback_scorecard}}
SELECT 'raw' AS source,
    (SELECT count(*) FROM raw_restaurants) AS restaurants,
    (SELECT count(*) FROM raw_reviews) AS reviews,
    *
FROM {{_headline_means}}
