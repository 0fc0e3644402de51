SELECT id, (s + 10) * 1000 AS window_end, count(*)::BIGINT AS warnings, max(temperature) AS max_temperature
FROM (
    SELECT id, temperature, CAST(floor(timestamp / 10.0) AS BIGINT) * 10 AS s
    FROM sensor_readings
    WHERE timestamp IS NOT NULL AND temperature > 30 AND NOT isnan(temperature)
)
GROUP BY id, s
