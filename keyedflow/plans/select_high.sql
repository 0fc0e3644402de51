SELECT seq, id, timestamp, temperature
FROM sensor_readings
WHERE temperature > 30 AND NOT isnan(temperature)
