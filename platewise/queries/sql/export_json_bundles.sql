WITH restaurants AS (
    SELECT 'standard' AS collector, city, snapshot_ts, seq, name FROM {{collect_standard_restaurants}}
    UNION ALL
    SELECT 'business', run_city, snapshot_ts, seq, name FROM {{collect_businesses}}
), reviews AS (
    SELECT 'standard' AS collector, city, snapshot_ts, count(*) AS reviews
    FROM {{collect_standard_reviews}} GROUP BY ALL
    UNION ALL
    SELECT 'business', run_city, snapshot_ts, count(*) FROM {{collect_business_reviews}} GROUP BY ALL
), countries AS (
    SELECT collector, city, snapshot_ts, min(country) AS country FROM api_responses GROUP BY ALL
)
SELECT collector, city, snapshot_ts AS collection_date, country,
    count(*) AS total_restaurants,
    coalesce(max(reviews.reviews), 0) AS total_reviews,
    CASE collector WHEN 'standard' THEN 'places' END AS api_source,
    string_agg(name, '|' ORDER BY seq) AS restaurant_names
FROM restaurants
JOIN countries USING (collector, city, snapshot_ts)
LEFT JOIN reviews USING (collector, city, snapshot_ts)
GROUP BY collector, city, snapshot_ts, country
