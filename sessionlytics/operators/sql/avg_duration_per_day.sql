-- Mean recorded session length in seconds; zero, null and missing last hits left out.
WITH d AS (SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS time, CASE WHEN len(hits) > 0 THEN hits[len(hits)].time END AS ms
           FROM web_sessions)
SELECT time, CAST(sum(ms) AS DOUBLE) / 1000.0 / count(*) AS duration
FROM d WHERE ms IS NOT NULL AND ms <> 0 GROUP BY time
