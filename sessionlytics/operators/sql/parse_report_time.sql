-- Hour keys read as wall-clock timestamps.
WITH r AS (SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:10] AS time, count(*) AS visits FROM web_sessions GROUP BY 1)
SELECT time, visits, try_strptime(time, '%Y%m%d%H') AS ts FROM r
