-- Whole hours between consecutive visits of a visitor, per Pacific local day of the later one.
WITH visits AS (
  SELECT visitId, min(fullVisitorId) AS visitor, min(visitStartTime) AS visitStartTime
  FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY visitId
), pairs AS (
  SELECT visitStartTime, visitStartTime - lag(visitStartTime) OVER (PARTITION BY visitor ORDER BY visitStartTime) AS away FROM visits
)
SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d') AS date, CAST(away // 3600 AS BIGINT) AS hours, count(*) AS intervals FROM pairs WHERE away IS NOT NULL GROUP BY 1, 2
