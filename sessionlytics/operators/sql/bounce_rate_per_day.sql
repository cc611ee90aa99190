-- Sessions, one-hit sessions and their share per Pacific local day and landing page.
SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS date, hits[1].page.pagePath AS target, count(*) AS sessions,
       count(*) FILTER (WHERE len(hits) = 1) AS bounces,
       CAST(count(*) FILTER (WHERE len(hits) = 1) AS DOUBLE) / count(*) AS bounce_rate
FROM web_sessions WHERE len(hits) > 0 GROUP BY 1, 2
