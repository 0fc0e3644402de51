SELECT id, s AS window_start, s + 10 AS window_end, count(*)::BIGINT AS count, avg(temperature) AS avg_temperature
FROM (SELECT id, temperature, CAST(floor(timestamp / 10.0) AS BIGINT) * 10 AS s FROM sensor_readings WHERE timestamp IS NOT NULL)
GROUP BY id, s
