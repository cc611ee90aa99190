-- Per-day OS counts in binary key order with a position.
WITH r AS (SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS time, device.operatingSystem AS os, count(*) AS count
           FROM web_sessions GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY time NULLS FIRST, os NULLS FIRST) AS position, time, os, count FROM r
