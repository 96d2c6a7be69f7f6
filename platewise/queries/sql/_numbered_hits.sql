-- The hits that are new to each standard run, as JSON, numbered in order of arrival.
WITH found AS (
    SELECT *, hit ->> 'place_id' AS place_id
    FROM {{_hits}} AS hits
    SEMI JOIN {{followed_search_pages}} AS followed USING (city, snapshot_ts, query_idx, page)
    WHERE collector = 'standard' AND endpoint = 'place_search'
)
SELECT *, row_number() OVER (PARTITION BY city, snapshot_ts ORDER BY query_idx, page, pos)::INT AS seq
FROM found
WHERE page > 1 OR NOT EXISTS (
    SELECT 1 FROM found AS earlier
    WHERE earlier.city = found.city AND earlier.snapshot_ts = found.snapshot_ts
        AND earlier.query_idx < found.query_idx AND earlier.place_id IS NOT DISTINCT FROM found.place_id
)
