SELECT id, best.seq AS best_seq, best.ts AS timestamp, best.t AS temperature
FROM (
    SELECT id,
           arg_max({'seq': seq, 'ts': timestamp, 't': temperature},
                   {'present': temperature IS NOT NULL,
                    'value': coalesce(temperature, 0),
                    'positive_zero': CASE WHEN temperature = 0 AND CAST(temperature AS VARCHAR) <> '-0.0' THEN 1 ELSE 0 END,
                    'neg_seq': -seq}) AS best
    FROM sensor_readings
    GROUP BY id
)
