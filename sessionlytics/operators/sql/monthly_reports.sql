-- Row counts and totals of the range job's six reports, 2024-10-27 to 2024-11-09.
WITH t AS (SELECT path, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM session_lines),
c AS (SELECT *, CASE WHEN tl = '' THEN 'empty'
                     WHEN NOT json_valid(tl) OR json_type(tl) <> 'OBJECT' THEN 'malformed'
                     WHEN json_type(tl, '$.visitStartTime') IN ('UBIGINT', 'BIGINT') THEN NULL
                     WHEN json_type(tl, '$.visitStartTime') = 'VARCHAR'
                          AND regexp_full_match(json_extract_string(tl, '$.visitStartTime'), '-?[0-9]+') THEN NULL
                     ELSE 'no_start_time' END AS reason,
             TRY_CAST(json_extract_string(tl, '$.visitStartTime') AS BIGINT) AS vst,
             regexp_extract(path, '(^|/)ga_sessions_([0-9]{8})\.json$', 2) AS fday
      FROM t),
s AS (SELECT vst, json_extract_string(tl, '$.fullVisitorId') AS vid,
              json_extract_string(tl, '$.device.operatingSystem') AS os,
              json_extract_string(tl, '$.device.browser') AS browser,
              json_extract_string(tl, '$.geoNetwork.country') AS country,
              json_extract_string(tl, '$.trafficSource.source') AS src,
              json_extract_string(tl, '$.trafficSource.referralPath') AS rpath,
              json_transform(tl, '{"hits":[{"time":"BIGINT","page":{"pagePath":"VARCHAR"}}]}').hits AS hits,
              strftime(timezone('America/Los_Angeles', to_timestamp(vst)), '%Y%m%d%H%M%S') AS k
       FROM c WHERE reason IS NULL AND fday <> '' AND fday BETWEEN '20241027' AND '20241109'),
dur AS (SELECT k[1:8] AS d, CASE WHEN len(hits) > 0 THEN hits[len(hits)].time END AS ms FROM s)
SELECT 'hourly_visit_pattern' AS report, count(DISTINCT k[9:10]) AS rows, count(*) AS total FROM s
UNION ALL SELECT 'popular_os', (SELECT count(*) FROM (SELECT DISTINCT k[1:8], os FROM s)), count(*) FROM s
UNION ALL SELECT 'popular_browser', (SELECT count(*) FROM (SELECT DISTINCT k[1:8], browser FROM s)), count(*) FROM s
UNION ALL SELECT 'country_dist', (SELECT count(*) FROM (SELECT DISTINCT k[1:8], country FROM s)), count(*) FROM s
UNION ALL SELECT 'average_visit_duration', (SELECT count(DISTINCT d) FROM dur WHERE ms IS NOT NULL AND ms <> 0), NULL
UNION ALL SELECT 'popular_page',
  (SELECT count(*) FROM (SELECT DISTINCT s.k[1:8], u.h.page.pagePath FROM s, LATERAL (SELECT unnest(hits) AS h) u)),
  (SELECT sum(len(hits)) FROM s)::BIGINT
