SELECT city, snapshot_ts, responses, rejected,
    coalesce(hits_landed, 0) AS hits_landed,
    coalesce(hits_followed, 0)::BIGINT AS hits_followed,
    coalesce(hits_kept, 0) AS hits_kept,
    coalesce(with_details, 0) AS with_details,
    coalesce(reviews, 0)::BIGINT AS reviews
FROM (
    SELECT city, snapshot_ts, count(*) AS responses, count(reason) AS rejected
    FROM {{_judged_responses}} WHERE collector = 'standard' GROUP BY ALL
)
LEFT JOIN (
    SELECT city, snapshot_ts, count(*) AS hits_landed
    FROM {{place_search_hits}} WHERE collector = 'standard' GROUP BY ALL
) USING (city, snapshot_ts)
LEFT JOIN (
    SELECT city, snapshot_ts, sum(hits) AS hits_followed FROM {{followed_search_pages}} GROUP BY ALL
) USING (city, snapshot_ts)
LEFT JOIN (
    SELECT city, snapshot_ts, count(*) AS hits_kept, count(*) FILTER (has_details) AS with_details,
        sum(len(reviews)) AS reviews
    FROM {{_standard_places}} GROUP BY ALL
) USING (city, snapshot_ts)
