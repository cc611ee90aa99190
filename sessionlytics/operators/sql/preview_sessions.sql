-- The five sessions with the smallest visitId.
SELECT visitId, fullVisitorId, visitStartTime, date FROM web_sessions
ORDER BY visitId, visitStartTime, fullVisitorId LIMIT 5
