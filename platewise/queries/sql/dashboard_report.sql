WITH mart AS {{mart_top_restaurants}}, shown AS (
    SELECT * FROM mart
    UNION ALL BY NAME
    SELECT * FROM {{fallback_scorecard}} WHERE NOT EXISTS (SELECT 1 FROM mart)
)
SELECT (SELECT count(*) FROM shown) AS restaurants,
    coalesce((SELECT nullif(count(*), 0) FROM {{stg_reviews}}), (SELECT count(*) FROM raw_reviews)) AS reviews,
    *
FROM {{_headline_means}}
