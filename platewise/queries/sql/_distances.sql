-- The rows `a` of `origins` and `b` of `targets` that lie within 330 metres of latitude, with their distance.
SELECT a, b,
    2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) AS distance_m
FROM origins AS a
JOIN targets AS b ON b.latitude BETWEEN a.latitude - 0.003 AND a.latitude + 0.003
WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180 AND abs(b.latitude) <= 90 AND abs(b.longitude) <= 180
