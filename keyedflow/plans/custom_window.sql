SELECT id, (s + 10) * 1000 AS window_end, count(*)::BIGINT AS count
FROM (SELECT id, CAST(floor(timestamp / 10.0) AS BIGINT) * 10 AS s FROM sensor_readings WHERE timestamp IS NOT NULL)
GROUP BY id, s
