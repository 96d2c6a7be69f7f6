WITH marked AS (
    SELECT *,
        (name, rating, price_level) IS DISTINCT FROM
            lag((name, rating, price_level)) OVER (PARTITION BY place_id ORDER BY snapshot_ts) AS starts
    FROM {{_counted_observations}}
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY place_id ORDER BY snapshot_ts)::INT AS version FROM marked
)
SELECT place_id, version, name, rating, price_level,
    min(snapshot_ts) AS valid_from,
    lead(min(snapshot_ts)) OVER (PARTITION BY place_id ORDER BY version) AS valid_to,
    count(*) AS observations
FROM numbered
GROUP BY place_id, version, name, rating, price_level
