WITH ranked AS (
    SELECT *,
           {'present': temperature IS NOT NULL,
            'value': coalesce(temperature, 0),
            'positive_zero': CASE WHEN temperature = 0 AND CAST(temperature AS VARCHAR) <> '-0.0' THEN 1 ELSE 0 END,
            'neg_seq': -seq} AS rank_key
    FROM sensor_readings
)
SELECT seq, id, best.ts AS timestamp, best.t AS temperature
FROM (
    SELECT seq, id, arg_max({'ts': timestamp, 't': temperature}, rank_key) OVER w AS best
    FROM ranked
    WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
