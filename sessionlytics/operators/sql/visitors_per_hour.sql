-- Distinct visitors per Pacific local key; all null ids count as one visitor.
SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:10] AS time,
       count(DISTINCT fullVisitorId) + max(CASE WHEN fullVisitorId IS NULL THEN 1 ELSE 0 END) AS visitors
FROM web_sessions WHERE strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] = '20241103' GROUP BY 1
