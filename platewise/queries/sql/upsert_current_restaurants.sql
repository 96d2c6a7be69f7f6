SELECT place_id, observation_id, city, name, rating, user_ratings_total, price_level, formatted_address,
    min(snapshot_ts) OVER (PARTITION BY place_id) AS first_seen,
    snapshot_ts AS last_seen
FROM restaurant_snapshots
WHERE place_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY snapshot_ts DESC, observation_id DESC) = 1
