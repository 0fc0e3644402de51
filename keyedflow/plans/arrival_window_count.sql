SELECT id, (w + 1) * 10000 AS window_end, count(*)::BIGINT AS count
FROM (SELECT id, CAST(floor(epoch_us(arrived_at) / 10000000.0) AS BIGINT) AS w FROM sensor_readings)
GROUP BY id, w
