SELECT seq, id, timestamp, temperature, 'high' AS route
FROM sensor_readings WHERE temperature > 30 AND NOT isnan(temperature)
UNION ALL
SELECT seq, id, timestamp, temperature, 'low' AS route
FROM sensor_readings WHERE NOT coalesce(temperature > 30 AND NOT isnan(temperature), false)
UNION ALL
SELECT seq, id, timestamp, temperature, 'all' AS route FROM sensor_readings
