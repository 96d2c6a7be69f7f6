-- The steps' durations are measured, and so are left out.
WITH outcome AS (
    SELECT *, (SELECT count(*) FROM {{quality_report}} WHERE status = 'fail') AS failing
    FROM {{warehouse_sanity_checks}}
)
SELECT
    unnest([1, 2, 3, 4]) AS step_no,
    unnest(['load', 'build', 'test', 'sanity']) AS step,
    unnest([
        'success', 'success', if(failing > 0, 'failed', 'success'), if(failing > 0, 'skipped', outcome.status)
    ]) AS status,
    unnest([
        (SELECT count(*) FROM raw_restaurants) + (SELECT count(*) FROM raw_reviews),
        restaurant_count,
        failing,
        if(failing > 0, NULL, sentiment_consistency_issues)
    ]) AS amount,
    if(failing > 0, 'FAILED', 'SUCCESS') AS overall_status
FROM outcome
