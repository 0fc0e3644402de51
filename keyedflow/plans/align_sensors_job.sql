WITH points AS (
    SELECT id, seq, timestamp, temperature,
           unnest(range(CAST(-floor(-timestamp / 60.0) AS BIGINT) * 60, timestamp + 600, 60)) AS minute
    FROM sensor_readings WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
)
SELECT id, minute, arg_max(temperature, (timestamp, seq)) AS temperature, minute - max(timestamp) AS age
FROM points GROUP BY id, minute
