-- Visitors by Pacific local day of their first visit and days until a later one.
WITH days AS (
  SELECT DISTINCT fullVisitorId, CAST(timezone('America/Los_Angeles', to_timestamp(visitStartTime)) AS DATE) AS day FROM web_sessions WHERE fullVisitorId IS NOT NULL
), firsts AS (
  SELECT fullVisitorId, min(day) AS first FROM days GROUP BY 1
), cohorts AS (
  SELECT first, count(*) AS cohort FROM firsts GROUP BY 1
)
SELECT strftime(first, '%Y%m%d') AS first_day, CAST(day - first AS INTEGER) AS days_later, count(*) AS visitors, cohort
FROM days JOIN firsts USING (fullVisitorId) JOIN cohorts USING (first) GROUP BY ALL
