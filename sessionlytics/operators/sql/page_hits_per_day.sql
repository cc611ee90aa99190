-- Hits per Pacific local start day and page path.
SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS date, u.h.page.pagePath AS pagePath, count(*) AS count
FROM web_sessions, LATERAL (SELECT unnest(hits) AS h) u GROUP BY 1, 2
