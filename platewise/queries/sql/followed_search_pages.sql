WITH RECURSIVE good AS (
    SELECT city, snapshot_ts, query_idx, page, response_id,
        coalesce(json_array_length(doc, 'results'), 0)::INT AS hits,
        coalesce((doc ->> 'next_page_token') <> '', false) AS has_next
    FROM {{_good_pages}}
    WHERE collector = 'standard' AND endpoint = 'place_search'
), followed AS (
    SELECT * FROM good WHERE page = 1
    UNION ALL
    SELECT good.*
    FROM followed JOIN good USING (city, snapshot_ts, query_idx)
    WHERE followed.has_next AND good.page = followed.page + 1 AND good.page <= 6
)
SELECT * FROM followed
