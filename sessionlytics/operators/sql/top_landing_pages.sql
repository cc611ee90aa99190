-- Five landing pages with most sessions on 2024-11-03.
WITH pairs AS (SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS date, hits[1].page.pagePath AS target, CASE WHEN trafficSource.referralPath IS NULL OR trafficSource.referralPath = '/' THEN coalesce(trafficSource.source, 'None') ELSE coalesce(trafficSource.source, 'None') || trafficSource.referralPath END AS source, count(*) AS count FROM web_sessions WHERE len(hits) > 0 GROUP BY 1, 2, 3), dp AS (SELECT * FROM pairs WHERE date = '20241103'), ts AS (SELECT source, CAST(sum(count) AS BIGINT) AS count, row_number() OVER (ORDER BY sum(count) DESC, source ASC NULLS FIRST) AS rank FROM dp GROUP BY source QUALIFY rank <= 5),
tt AS (SELECT target, CAST(sum(count) AS BIGINT) AS count, row_number() OVER (ORDER BY sum(count) DESC, target ASC NULLS FIRST) AS rank FROM dp GROUP BY target QUALIFY rank <= 5) SELECT rank, target, count FROM tt
