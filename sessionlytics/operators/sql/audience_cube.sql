-- Visits and distinct visitors for all combinations of day, country, browser and OS, with subtotals.
WITH s AS (
  SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d') AS date, geoNetwork.country AS country,
         device.browser AS browser, device.operatingSystem AS os, coalesce('v' || fullVisitorId, '') AS visitor
  FROM web_sessions
)
SELECT concat_ws(',', CASE WHEN grouping(date) = 0 THEN 'date' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(browser) = 0 THEN 'browser' END, CASE WHEN grouping(os) = 0 THEN 'os' END) AS grouped,
       date, country, browser, os, count(*) AS visits, count(DISTINCT visitor) AS visitors
FROM s GROUP BY CUBE (date, country, browser, os) HAVING count(*) > 0
