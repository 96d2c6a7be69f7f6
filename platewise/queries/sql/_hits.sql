-- The elements of every good search page of either source, as JSON.
SELECT collector, city, snapshot_ts, endpoint, query_idx, page,
    generate_subscripts(items, 1)::INT AS pos, unnest(items) AS hit
FROM (
    SELECT *, json_extract(doc -> if(endpoint = 'place_search', 'results', 'businesses'), '$[*]') AS items
    FROM {{_good_pages}}
)
