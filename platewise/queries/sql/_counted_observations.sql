-- The observation that counts for each identified place and run.
SELECT *
FROM restaurant_snapshots
WHERE place_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY place_id, snapshot_ts ORDER BY observation_id DESC) = 1
