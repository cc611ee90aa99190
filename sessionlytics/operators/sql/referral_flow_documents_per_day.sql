-- The flow document of every Pacific local day with its own top five.
WITH pairs AS (SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS date, hits[1].page.pagePath AS target, CASE WHEN trafficSource.referralPath IS NULL OR trafficSource.referralPath = '/' THEN coalesce(trafficSource.source, 'None') ELSE coalesce(trafficSource.source, 'None') || trafficSource.referralPath END AS source, count(*) AS count
               FROM web_sessions WHERE len(hits) > 0 GROUP BY 1, 2, 3),
ts AS (SELECT date, source, rank FROM (SELECT date, source, row_number() OVER (PARTITION BY date ORDER BY sum(count) DESC, source ASC NULLS FIRST) AS rank FROM pairs GROUP BY date, source) WHERE rank <= 5),
tt AS (SELECT date, target, rank FROM (SELECT date, target, row_number() OVER (PARTITION BY date ORDER BY sum(count) DESC, target ASC NULLS FIRST) AS rank FROM pairs GROUP BY date, target) WHERE rank <= 5),
rl AS (SELECT p.date,
              CASE WHEN EXISTS (SELECT 1 FROM ts WHERE ts.date = p.date AND ts.source IS NOT DISTINCT FROM p.source) THEN p.source ELSE 'other source' END AS source,
              CASE WHEN EXISTS (SELECT 1 FROM tt WHERE tt.date = p.date AND tt.target IS NOT DISTINCT FROM p.target) THEN p.target ELSE 'other target' END AS target,
              count FROM pairs p),
links AS (SELECT date, source, target, CAST(sum(count) AS BIGINT) AS value FROM rl GROUP BY 1, 2, 3),
nodes AS (SELECT date, 0 AS part, rank, source AS name FROM ts UNION ALL SELECT date, 1, rank, target FROM tt
          UNION ALL SELECT DISTINCT date, 2, 1, 'other source' FROM pairs
          UNION ALL SELECT DISTINCT date, 3, 1, 'other target' FROM pairs),
n AS (SELECT date, list({'name': name} ORDER BY part, rank) AS nodes FROM nodes GROUP BY date),
l AS (SELECT date, list({'source': source, 'target': target, 'value': value} ORDER BY source NULLS FIRST, target NULLS FIRST) AS links FROM links GROUP BY date)
SELECT n.date, n.nodes, l.links FROM n JOIN l ON n.date = l.date
