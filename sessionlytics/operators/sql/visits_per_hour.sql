-- Sessions per Pacific local key.
SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:10] AS time, count(*) AS visits FROM web_sessions WHERE strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] = '20241103' GROUP BY 1
