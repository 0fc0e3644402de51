SELECT seq, id, timestamp, temperature, ['high'] AS tags
FROM sensor_readings
WHERE temperature > 30 AND NOT isnan(temperature)
