WITH failed AS (
    SELECT *,
        ts > lag(ts) OVER (PARTITION BY function_name ORDER BY ts) + INTERVAL 300 SECOND AS starts
    FROM (SELECT DISTINCT * FROM function_invocations WHERE is_error)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY function_name ORDER BY ts) AS burst FROM failed
)
SELECT function_name, min(ts) AS first_error, max(ts) AS last_error,
    count(*) AS errors, count(*) FILTER (duration >= 900000) AS timeouts
FROM numbered
GROUP BY function_name, burst
