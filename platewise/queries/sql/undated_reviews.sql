SELECT city, if(time > 0, 'time_out_of_range', 'unknown_time') AS reason, count(*) AS reviews
FROM raw_reviews
WHERE rating BETWEEN 1 AND 5 AND coalesce(time, 0) NOT BETWEEN 1 AND 9223340414454
GROUP BY ALL
