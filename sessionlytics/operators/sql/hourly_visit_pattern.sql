-- Sessions per Pacific hour of day.
SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[9:10] AS time, count(*) AS visits FROM web_sessions GROUP BY 1
