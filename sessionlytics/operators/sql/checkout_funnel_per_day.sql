-- Visits per Pacific local day that open the checkout pages in order, at least up to each step.
WITH RECURSIVE visits AS (
  SELECT visitId, any_value(strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d')) AS date,
         any_value(list_transform(hits, lambda h: h.page.pagePath)) AS pages
  FROM web_sessions GROUP BY visitId
), steps AS (
  SELECT * FROM (VALUES (0, NULL), (1, '/basket.html'), (2, '/yourinfo.html'), (3, '/payment.html'), (4, '/revieworder.html'), (5, '/ordercompleted.html')) s(step, page)
), reached AS (
  SELECT visitId, date, pages, 0 AS step FROM visits
  UNION ALL
  SELECT visitId, date, pages[list_position(pages, s.page) + 1:], s.step FROM reached r JOIN steps s ON s.step = r.step + 1 WHERE list_contains(pages, s.page)
)
SELECT d.date, s.step, s.page, count(r.visitId) AS visits
FROM (SELECT DISTINCT date FROM visits) d CROSS JOIN steps s LEFT JOIN reached r ON r.date = d.date AND r.step = s.step GROUP BY ALL
