SELECT row_number() OVER (ORDER BY seq) - 1 AS seq, id, timestamp, temperature FROM sensor_readings
