SELECT function_name,
    time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
    time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end,
    count(*) AS invocations,
    count(*) FILTER (is_error) AS errors,
    coalesce(sum(duration), 0) AS total_duration
FROM (SELECT DISTINCT * FROM function_invocations)
GROUP BY ALL
