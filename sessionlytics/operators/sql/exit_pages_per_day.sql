-- Sessions per Pacific local day by the page of their last hit.
SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS date, hits[len(hits)].page.pagePath AS pagePath, count(*) AS sessions
FROM web_sessions WHERE len(hits) > 0 GROUP BY 1, 2
