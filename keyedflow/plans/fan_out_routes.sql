SELECT seq, id, timestamp, temperature,
       CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS route
FROM sensor_readings
