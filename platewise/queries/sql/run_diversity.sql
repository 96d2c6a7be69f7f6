WITH listed AS (
    SELECT city, snapshot_ts, search_strategy, if(isnan(rating), NULL, rating) AS stars
    FROM {{collect_diverse_restaurants}}
), sections AS (
    SELECT city, snapshot_ts, 'summary' AS section, count(*) AS restaurants, count(stars) AS rated_restaurants,
        avg(stars) AS avg_rating, min(stars) AS min_rating, max(stars) AS max_rating,
        count(DISTINCT [search_strategy]) AS strategies
    FROM listed GROUP BY ALL
    UNION ALL BY NAME
    SELECT city, snapshot_ts, 'strategy' AS section, search_strategy, count(*) AS restaurants,
        count(stars) AS rated_restaurants,
        round_even(sum(round(stars * 1e6)) / (count(stars) * 1e4), 0) / 100 AS avg_rating
    FROM listed GROUP BY ALL
    UNION ALL BY NAME
    SELECT city, snapshot_ts, 'rating' AS section, stars AS rating, count(*) AS restaurants,
        count(*) AS rated_restaurants
    FROM listed WHERE stars IS NOT NULL GROUP BY ALL
)
SELECT city, snapshot_ts, section, search_strategy, rating, restaurants, rated_restaurants, avg_rating,
    min_rating, max_rating, max_rating - min_rating AS rating_range, strategies
FROM sections
