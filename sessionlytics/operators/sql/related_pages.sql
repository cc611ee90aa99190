-- The ten pages most closely tied to each page by the visits they share.
WITH visits AS (
  SELECT visitId, any_value(list_transform(hits, lambda h: h.page.pagePath)) AS pages FROM web_sessions GROUP BY visitId
), seen AS (
  SELECT DISTINCT visitId, page FROM (SELECT visitId, unnest(pages) AS page FROM visits) WHERE page IS NOT NULL
), counts AS (
  SELECT page, count(*) AS n FROM seen GROUP BY page
), pairs AS (
  SELECT a.page, b.page AS related, count(*) AS together FROM seen a JOIN seen b USING (visitId) WHERE a.page <> b.page GROUP BY ALL
), shares AS (
  SELECT p.*, CAST(together AS DOUBLE) / (a.n + b.n - together) AS share FROM pairs p JOIN counts a ON a.page = p.page JOIN counts b ON b.page = related
)
SELECT page, row_number() OVER (PARTITION BY page ORDER BY share DESC, related) AS rank, related, together, share FROM shares QUALIFY rank <= 10
