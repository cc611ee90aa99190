-- One flat row per session with keys and dimensions.
SELECT visitId, fullVisitorId AS visitorId, strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:10] AS hour,
       device.browser AS browser, device.operatingSystem AS os, geoNetwork.country AS country,
       CASE WHEN len(hits) > 0 THEN hits[1].page.pagePath END AS target,
       CASE WHEN len(hits) > 0 THEN
         CASE WHEN trafficSource.referralPath IS NULL OR trafficSource.referralPath = '/'
              THEN coalesce(trafficSource.source, 'None')
              ELSE coalesce(trafficSource.source, 'None') || trafficSource.referralPath END
       END AS source,
       CAST(coalesce(len(hits), 0) AS INTEGER) AS hit_count,
       CASE WHEN len(hits) > 0 THEN hits[len(hits)].time END AS last_hit_ms
FROM web_sessions
