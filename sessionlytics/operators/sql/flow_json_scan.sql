-- Report-day links with the positions of their nodes.
WITH pairs AS (SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS date, hits[1].page.pagePath AS target, CASE WHEN trafficSource.referralPath IS NULL OR trafficSource.referralPath = '/' THEN coalesce(trafficSource.source, 'None') ELSE coalesce(trafficSource.source, 'None') || trafficSource.referralPath END AS source, count(*) AS count FROM web_sessions WHERE len(hits) > 0 GROUP BY 1, 2, 3), dp AS (SELECT * FROM pairs WHERE date = '20241103'), ts AS (SELECT source, CAST(sum(count) AS BIGINT) AS count, row_number() OVER (ORDER BY sum(count) DESC, source ASC NULLS FIRST) AS rank FROM dp GROUP BY source QUALIFY rank <= 5),
tt AS (SELECT target, CAST(sum(count) AS BIGINT) AS count, row_number() OVER (ORDER BY sum(count) DESC, target ASC NULLS FIRST) AS rank FROM dp GROUP BY target QUALIFY rank <= 5), rl AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM ts WHERE ts.source IS NOT DISTINCT FROM dp.source) THEN dp.source ELSE 'other source' END AS source,
                   CASE WHEN EXISTS (SELECT 1 FROM tt WHERE tt.target IS NOT DISTINCT FROM dp.target) THEN dp.target ELSE 'other target' END AS target,
                   count FROM dp), nodes AS (SELECT 0 AS part, rank, source AS name FROM ts UNION ALL SELECT 1, rank, target FROM tt
                UNION ALL SELECT 2, 1, 'other source' UNION ALL SELECT 3, 1, 'other target'),
links AS (SELECT source, target, CAST(sum(count) AS BIGINT) AS value FROM rl GROUP BY 1, 2),
pos AS (SELECT row_number() OVER (ORDER BY part, rank) AS position, name FROM nodes)
SELECT source, target, value,
       (SELECT min(position) FROM pos WHERE pos.name IS NOT DISTINCT FROM links.source) AS source_pos,
       (SELECT min(position) FROM pos WHERE pos.name IS NOT DISTINCT FROM links.target) AS target_pos
FROM links
