SELECT DISTINCT seq, id, timestamp, temperature, arrived_at AT TIME ZONE 'UTC' AS arrived_at FROM sensor_readings
