WITH lost AS (
    SELECT city, name, formatted_address, count(*) AS listings
    FROM raw_restaurants WHERE place_id IS NULL GROUP BY ALL
), known AS (
    SELECT city, name, formatted_address, place_id FROM raw_restaurants
    UNION
    SELECT city, name, formatted_address, place_id FROM restaurant_snapshots
)
SELECT lost.*,
    count(place_id) AS candidates,
    if(candidates = 1, min(place_id), NULL) AS recovered_place_id,
    CASE candidates WHEN 0 THEN 'unknown' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END AS outcome
FROM lost LEFT JOIN known USING (city, name, formatted_address)
GROUP BY lost.city, lost.name, lost.formatted_address, listings
