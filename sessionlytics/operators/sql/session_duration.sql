-- Local start day and the recorded time of the last hit.
SELECT visitId, strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS day,
       CASE WHEN len(hits) > 0 THEN hits[len(hits)].time END AS last_hit_ms
FROM web_sessions
