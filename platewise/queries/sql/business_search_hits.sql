SELECT collector, city, snapshot_ts, query_idx, page, pos,
    hit ->> 'id' AS id,
    hit ->> 'name' AS name,
    (hit ->> 'rating')::DOUBLE AS rating,
    (hit ->> 'review_count')::INT AS review_count,
    hit ->> 'price' AS price,
    hit ->> 'phone' AS phone,
    (hit ->> 'is_closed')::BOOLEAN AS is_closed
FROM {{_hits}}
WHERE endpoint = 'business_search'
