-- Each step of the recursion carries the accepted hits forward and adds those of the next strategy.
WITH RECURSIVE candidates AS (
    SELECT city, snapshot_ts, query_idx, pos, place_id, name, rating, user_ratings_total,
        search_strategy, expected_rating_range, quota, turn
    FROM {{place_search_hits}} AS hits
    JOIN (SELECT *, row_number() OVER (ORDER BY query_idx) AS turn FROM search_strategies) USING (query_idx)
    WHERE collector = 'diverse' AND page = 1
), steps AS (
    SELECT DISTINCT city, snapshot_ts, 0::BIGINT AS turn,
        []::STRUCT(query_idx BIGINT, pos INT, place_id VARCHAR, name VARCHAR)[] AS accepted
    FROM candidates
    UNION ALL
    SELECT steps.city, steps.snapshot_ts, steps.turn + 1,
        list_concat(
            accepted,
            list({query_idx: query_idx, pos: pos, place_id: place_id, name: name} ORDER BY pos) FILTER (
                pos IS NOT NULL AND len([
                    seen FOR seen IN accepted
                    IF seen.place_id IS NOT DISTINCT FROM place_id OR seen.name = coalesce(name, '')
                ]) = 0
            )[1:greatest(max(quota), 0)]
        )
    FROM steps
    LEFT JOIN candidates ON candidates.city = steps.city AND candidates.snapshot_ts = steps.snapshot_ts
        AND candidates.turn = steps.turn + 1
    WHERE steps.turn < (SELECT count(*) FROM search_strategies)
    GROUP BY steps.city, steps.snapshot_ts, steps.turn, accepted
)
SELECT * EXCLUDE (quota, turn)
FROM candidates
SEMI JOIN (SELECT city, snapshot_ts, unnest(accepted, recursive := true) FROM steps)
    USING (city, snapshot_ts, query_idx, pos)
