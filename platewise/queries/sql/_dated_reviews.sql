-- Valid reviews whose time of writing is known and fits a timestamp.
SELECT *, make_timestamp(time * 1000000) AS reviewed_at
FROM raw_reviews
WHERE rating BETWEEN 1 AND 5 AND time BETWEEN 1 AND 9223340414454
