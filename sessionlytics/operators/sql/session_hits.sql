-- One row per hit with the session's local start hour.
SELECT visitId, CAST(u.pos AS INTEGER) AS position, strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:10] AS hour, u.h.page.pagePath AS pagePath
FROM web_sessions, LATERAL (SELECT unnest(hits) AS h, generate_subscripts(hits, 1) AS pos) u
