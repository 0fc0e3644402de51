SELECT seq, id, timestamp, best.t AS temperature
FROM (
    SELECT seq, id, timestamp,
           arg_max({'t': temperature},
                   CASE WHEN temperature IS NOT NULL THEN
                       {'value': temperature,
                        'positive_zero': CASE WHEN temperature = 0 AND CAST(temperature AS VARCHAR) <> '-0.0' THEN 1 ELSE 0 END}
                   END) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
    FROM sensor_readings
)
