-- Orders per Pacific local day by the last known source of the buyer's visits so far.
WITH visits AS (
  SELECT visitId, any_value(fullVisitorId) AS visitor, any_value(visitStartTime) AS start,
         any_value(CASE WHEN trafficSource.source <> '(direct)' THEN trafficSource.source || CASE WHEN trafficSource.referralPath = '/' THEN '' ELSE coalesce(trafficSource.referralPath, '') END END) AS label,
         bool_or(coalesce(len(list_filter(hits, lambda h: h.page.pagePath = '/ordercompleted.html')), 0) > 0) AS is_order
  FROM web_sessions GROUP BY visitId
), credited AS (
  SELECT *, last_value(label IGNORE NULLS) OVER (PARTITION BY visitor, CASE WHEN visitor IS NULL THEN visitId END ORDER BY start, visitId) AS credit FROM visits
)
SELECT strftime(timezone('America/Los_Angeles', to_timestamp(start)), '%Y%m%d') AS date, coalesce(credit, '(direct)') AS source, count(*) AS orders
FROM credited WHERE is_order GROUP BY ALL
