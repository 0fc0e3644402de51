SELECT id, s AS window_start, s + 2 AS window_end, count(*)::BIGINT AS count
FROM (SELECT id, CAST(floor(timestamp / 2.0) AS BIGINT) * 2 AS s FROM sensor_readings WHERE timestamp IS NOT NULL)
GROUP BY id, s
