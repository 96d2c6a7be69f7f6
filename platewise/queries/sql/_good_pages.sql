-- The last attempt at each search page of either source, if it is usable.
SELECT *
FROM {{_judged_responses}}
WHERE endpoint IN ('place_search', 'business_search') AND query_idx IS NOT NULL AND page IS NOT NULL
QUALIFY reason IS NULL
    AND response_id = max(response_id) OVER (PARTITION BY collector, city, snapshot_ts, endpoint, query_idx, page)
