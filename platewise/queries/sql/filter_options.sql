SELECT DISTINCT unnest(['rating_category', 'restaurant_tier']) AS filter,
    unnest([rating_category, restaurant_tier]) AS value
FROM {{mart_top_restaurants}}
