WITH runs AS (
    SELECT *, lag(snapshot_ts) OVER (PARTITION BY city ORDER BY snapshot_ts) AS previous_ts
    FROM (SELECT DISTINCT city, snapshot_ts FROM restaurant_snapshots)
    QUALIFY previous_ts IS NOT NULL
), kept AS (
    SELECT city, snapshot_ts AS seen_at, place_id, {name: name, rating: rating, price_level: price_level} AS facts
    FROM restaurant_snapshots
    WHERE place_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, snapshot_ts, place_id ORDER BY observation_id DESC) = 1
), older AS (
    SELECT runs.*, place_id, facts AS was FROM runs JOIN kept USING (city) WHERE seen_at = previous_ts
), newer AS (
    SELECT runs.*, place_id, facts AS now FROM runs JOIN kept USING (city) WHERE seen_at = snapshot_ts
)
SELECT city, snapshot_ts, place_id, previous_ts,
    CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    was.name AS old_name, now.name AS new_name,
    was.rating AS old_rating, now.rating AS new_rating,
    was.price_level AS old_price_level, now.price_level AS new_price_level
FROM older FULL JOIN newer USING (city, snapshot_ts, previous_ts, place_id)
WHERE was IS DISTINCT FROM now
