SELECT id, count(*)::BIGINT AS readings,
       count(*) FILTER (lag > 10)::BIGINT AS late_10s, count(*) FILTER (lag > 60)::BIGINT AS late_1m,
       count(*) FILTER (lag > 600)::BIGINT AS late_10m, count(*) FILTER (lag > 3600)::BIGINT AS late_1h,
       max(lag) AS max_lag
FROM (SELECT id, max(timestamp) OVER (ORDER BY seq) - timestamp AS lag
      FROM (SELECT DISTINCT seq, id, timestamp FROM sensor_readings WHERE timestamp IS NOT NULL))
GROUP BY id
