-- Sessions per Pacific local day, landing page and source label.
WITH pairs AS (SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS date, hits[1].page.pagePath AS target, CASE WHEN trafficSource.referralPath IS NULL OR trafficSource.referralPath = '/' THEN coalesce(trafficSource.source, 'None') ELSE coalesce(trafficSource.source, 'None') || trafficSource.referralPath END AS source, count(*) AS count FROM web_sessions WHERE len(hits) > 0 GROUP BY 1, 2, 3) SELECT * FROM pairs
