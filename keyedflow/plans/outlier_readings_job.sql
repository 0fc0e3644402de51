WITH readings AS (
    SELECT DISTINCT seq, id, timestamp, temperature FROM sensor_readings WHERE temperature IS NOT NULL
), finite AS (
    SELECT id, temperature FROM readings WHERE isfinite(temperature)
), usual AS (
    SELECT id, quantile_cont(temperature, 0.5) AS usual FROM finite GROUP BY id
), spread AS (
    SELECT id, usual, quantile_cont(abs(temperature - usual), 0.5) AS spread
    FROM finite JOIN usual USING (id) GROUP BY id, usual
)
SELECT seq, id, timestamp, temperature, usual
FROM readings LEFT JOIN spread USING (id)
WHERE NOT isfinite(temperature) OR round(abs(temperature - usual), 6) > round(5 * spread, 6)
