WITH origins AS (
    SELECT id, regexp_replace(lower(name), '[^\pL\p{Nd}]', '', 'g') AS plain, latitude, longitude
    FROM raw_businesses WHERE id IS NOT NULL AND plain <> ''
), targets AS (
    SELECT place_id, regexp_replace(lower(name), '[^\pL\p{Nd}]', '', 'g') AS plain, latitude, longitude
    FROM raw_restaurants WHERE place_id IS NOT NULL AND plain <> ''
), candidates AS (
    -- The built-in edit distance counts bytes, so each character of a pair is first given a one-byte code.
    SELECT a.id AS business_id, b.place_id,
        levenshtein(
            array_to_string([chr(list_position(letters, c)) FOR c IN regexp_extract_all(a.plain, '.')], ''),
            array_to_string([chr(list_position(letters, c)) FOR c IN regexp_extract_all(b.plain, '.')], '')
        )::INT AS name_distance,
        distance_m
    FROM (
        SELECT *, list_distinct(regexp_extract_all(a.plain || b.plain, '.')) AS letters
        FROM {{_distances}}
        WHERE distance_m <= 150
    )
)
SELECT *
FROM candidates
WHERE name_distance <= 2
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY name_distance, distance_m, place_id) = 1
