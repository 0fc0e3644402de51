SELECT seq, id,
       CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN temperature END AS temperature,
       CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high temp warning' ELSE 'normal' END AS status
FROM sensor_readings
