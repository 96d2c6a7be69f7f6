WITH origins AS (
    SELECT listing, latitude, longitude,
        regexp_replace(lower(name), '[^\pL\p{Nd}]', '', 'g') AS plain,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM (
        SELECT 'places:' || place_id AS listing, name, formatted_phone_number AS phone, latitude, longitude
        FROM raw_restaurants WHERE place_id <> ''
        UNION ALL
        SELECT 'business:' || id, name, phone, latitude, longitude FROM raw_businesses WHERE id <> ''
    )
), targets AS (
    SELECT * FROM origins WHERE plain <> ''
), links AS (
    SELECT listing AS one, listing AS other FROM origins
    UNION
    SELECT a.listing, b.listing FROM origins AS a JOIN origins AS b USING (digits) WHERE length(digits) >= 7
    UNION
    SELECT a.listing, b.listing FROM {{_distances}} WHERE a.plain = b.plain AND distance_m <= 100
)
SELECT node AS listing, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size
FROM {{_components}}
