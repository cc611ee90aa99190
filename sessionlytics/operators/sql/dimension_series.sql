-- Per-day OS counts as one time-ordered series per OS.
WITH r AS (SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS time, device.operatingSystem AS os, count(*) AS count
           FROM web_sessions GROUP BY 1, 2)
SELECT os, list({'time': time, 'count': count} ORDER BY time) AS points FROM r GROUP BY os
