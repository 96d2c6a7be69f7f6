WITH rated AS (
    SELECT place_id, snapshot_ts, arg_max(rating, observation_id) AS rating
    FROM restaurant_snapshots
    WHERE place_id IS NOT NULL AND rating > 0 AND rating <= 5
    GROUP BY ALL
)
SELECT *, lead(snapshot_ts) OVER newest AS previous_ts, lead(rating) OVER newest AS previous_rating
FROM rated
WINDOW newest AS (PARTITION BY place_id ORDER BY snapshot_ts DESC)
QUALIFY row_number() OVER newest = 1 AND previous_rating - rating > 0.25
