WITH numbered AS (
    SELECT id, seq, temperature, row_number() OVER (PARTITION BY id ORDER BY seq) AS n
    FROM sensor_readings
)
SELECT id, n, seq,
       avg(temperature) OVER (PARTITION BY id ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temperature
FROM numbered
QUALIFY n % 2 = 0
