SELECT seq, id, temperature FROM sensor_readings
