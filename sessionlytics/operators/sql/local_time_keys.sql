-- Pacific wall-clock keys of every session.
WITH k AS (SELECT visitId, visitStartTime, strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S') AS s FROM web_sessions)
SELECT visitId, visitStartTime, s AS second, s[1:12] AS minute, s[1:10] AS hour,
       s[1:8] AS day, s[9:10] AS hour_of_day
FROM k
