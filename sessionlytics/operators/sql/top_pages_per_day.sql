-- Ten most-hit pages of each Pacific local day.
WITH p AS (SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS date, u.h.page.pagePath AS pagePath, count(*) AS count
           FROM web_sessions, LATERAL (SELECT unnest(hits) AS h) u GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY count DESC, pagePath ASC NULLS FIRST) AS rank FROM p)
SELECT strptime(date, '%Y%m%d')::DATE AS date, pagePath, count, rank FROM r WHERE rank <= 10
