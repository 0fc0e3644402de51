SELECT id, s AS window_start, s + 15 AS window_end, count(*)::BIGINT AS count
FROM (
    SELECT id, CAST(floor(timestamp / 5.0) AS BIGINT) * 5 - k * 5 AS s
    FROM sensor_readings, range(3) AS r(k)
    WHERE timestamp IS NOT NULL
)
GROUP BY id, s
