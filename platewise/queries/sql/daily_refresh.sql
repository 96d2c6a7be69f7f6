WITH latest_places AS (
    SELECT * FROM {{collect_standard_restaurants}} QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY city)
), raw_restaurants AS (
    SELECT * EXCLUDE (place_id, name, formatted_address, types),
        CASE WHEN NOT list_contains({{_missing_tokens}}, COLUMNS('^(place_id|name|formatted_address|types)$'))
            THEN COLUMNS('^(place_id|name|formatted_address|types)$')
        END
    FROM latest_places
), raw_reviews AS (
    SELECT * EXCLUDE (place_id, restaurant_name, text),
        CASE WHEN NOT list_contains({{_missing_tokens}}, COLUMNS('^(place_id|restaurant_name|text)$'))
            THEN COLUMNS('^(place_id|restaurant_name|text)$')
        END
    FROM (SELECT * FROM {{collect_standard_reviews}} AS collected SEMI JOIN latest_places USING (city, snapshot_ts))
)
SELECT * FROM {{mart_top_restaurants}}
