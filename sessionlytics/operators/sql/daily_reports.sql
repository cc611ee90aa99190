-- Row counts and totals of the daily job's three reports for 2024-11-03.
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
       FROM c WHERE reason IS NULL AND fday <> '' AND fday BETWEEN '20241027' AND '20241103'),
d AS (SELECT * FROM s WHERE k[1:8] = '20241103'),
vh AS (SELECT k[1:10] AS h, count(*) AS n, count(DISTINCT vid) + max(CASE WHEN vid IS NULL THEN 1 ELSE 0 END) AS v FROM d GROUP BY 1),
dp AS (SELECT hits[1].page.pagePath AS target,
              CASE WHEN rpath IS NULL OR rpath = '/' THEN coalesce(src, 'None') ELSE coalesce(src, 'None') || rpath END AS source,
              count(*) AS count FROM d WHERE len(hits) > 0 GROUP BY 1, 2),
ts AS (SELECT source FROM dp GROUP BY source QUALIFY row_number() OVER (ORDER BY sum(count) DESC, source NULLS FIRST) <= 5),
tt AS (SELECT target FROM dp GROUP BY target QUALIFY row_number() OVER (ORDER BY sum(count) DESC, target NULLS FIRST) <= 5),
rl AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM ts WHERE ts.source IS NOT DISTINCT FROM dp.source) THEN source ELSE 'other source' END AS s,
              CASE WHEN EXISTS (SELECT 1 FROM tt WHERE tt.target IS NOT DISTINCT FROM dp.target) THEN target ELSE 'other target' END AS t,
              count FROM dp),
links AS (SELECT s, t, CAST(sum(count) AS BIGINT) AS value FROM rl GROUP BY 1, 2)
SELECT 'visit_per_hour' AS report, count(*) AS rows, sum(n)::BIGINT AS total FROM vh
UNION ALL SELECT 'visitor_per_hour', count(*), sum(v)::BIGINT FROM vh
UNION ALL SELECT 'referral_path', count(*), sum(value)::BIGINT FROM links
