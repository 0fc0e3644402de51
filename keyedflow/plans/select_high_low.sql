SELECT seq, id, timestamp, temperature FROM sensor_readings
