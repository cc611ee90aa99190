-- Sessions per Pacific local key.
SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:12] AS time, count(*) AS visits FROM web_sessions  GROUP BY 1
