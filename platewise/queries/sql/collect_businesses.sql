WITH kept AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY city, snapshot_ts ORDER BY (hit ->> 'rating')::DOUBLE DESC NULLS LAST, query_idx, page, pos
        )::INT AS seq,
        [coalesce(category ->> 'title', '') FOR category IN json_extract(hit, '$.categories[*]')] AS titles
    FROM {{_hits}}
    WHERE collector = 'business' AND endpoint = 'business_search'
    QUALIFY seq <= 20
)
SELECT kept.city AS run_city, snapshot_ts, seq,
    coalesce(hit ->> 'id', '') AS id,
    coalesce(hit ->> 'name', '') AS name,
    coalesce((hit ->> 'rating')::DOUBLE, 0) AS rating,
    coalesce((hit ->> 'review_count')::INT, 0) AS review_count,
    coalesce(hit ->> 'price', '') AS price,
    coalesce(hit ->> 'phone', '') AS phone,
    coalesce((hit ->> 'is_closed')::BOOLEAN, false) AS is_closed,
    coalesce(array_to_string(titles, ', '), '') AS categories,
    coalesce(titles[1], '') AS primary_category,
    coalesce(array_to_string(hit ->> '$.location.display_address[*]', ', '), '') AS address,
    coalesce(hit ->> '$.location.city', '') AS city,
    coalesce(hit ->> '$.location.state', '') AS state,
    coalesce(hit ->> '$.location.zip_code', '') AS zip_code,
    coalesce(hit ->> '$.location.country', '') AS country,
    (hit ->> '$.coordinates.latitude')::DOUBLE AS latitude,
    (hit ->> '$.coordinates.longitude')::DOUBLE AS longitude,
    strftime(snapshot_ts, '%Y-%m-%dT%H:%M:%S') AS collected_at
FROM kept
