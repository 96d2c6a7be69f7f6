WITH mart AS {{mart_top_restaurants}}, stored (table_name, place_ids) AS (
    SELECT 'raw_restaurants', list(place_id) FROM raw_restaurants
    UNION ALL SELECT 'raw_reviews', list(place_id) FROM raw_reviews
    UNION ALL SELECT 'stg_restaurants', list(place_id) FROM {{stg_restaurants}}
    UNION ALL SELECT 'stg_reviews', list(place_id) FROM {{stg_reviews}}
    UNION ALL SELECT 'mart_top_restaurants', list(place_id) FROM mart
    UNION ALL SELECT 'live_scorecard', list(place_id) FROM mart
    UNION ALL SELECT 'check_failures', list(place_id) FROM {{store_failures}}
    UNION ALL SELECT 'current_restaurants', list(place_id) FROM {{upsert_current_restaurants}}
    UNION ALL SELECT 'run_metrics', list(NULL) FROM {{run_metrics}}
)
SELECT table_name, if(table_name LIKE 'stg%', 'view', 'table') AS kind,
    coalesce(len(place_ids), 0) AS n_rows,
    if(table_name = 'run_metrics', NULL, coalesce(len(list_distinct(place_ids)), 0)) AS places,
    if(table_name = 'run_metrics', NULL, coalesce(len(list_intersect(list_distinct(place_ids), scored)), 0))
        AS places_in_mart
FROM (SELECT *, (SELECT list(place_id) FROM mart) AS scored FROM stored)
