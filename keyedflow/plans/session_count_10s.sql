WITH t AS (
    SELECT id, timestamp AS ts, lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS prev
    FROM sensor_readings WHERE timestamp IS NOT NULL
), s AS (
    SELECT id, ts,
           sum(CASE WHEN prev IS NULL OR ts - prev > 10 THEN 1 ELSE 0 END)
               OVER (PARTITION BY id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM t
)
SELECT id, min(ts) AS session_start, max(ts) + 10 AS session_end, count(*)::BIGINT AS count
FROM s GROUP BY id, sid
