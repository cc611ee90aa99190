-- Rows of the erased visitor and other rows in each part of the session table and the export lines.
WITH t AS (SELECT path, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM session_lines),
l AS (SELECT path, coalesce(CASE WHEN json_valid(tl) AND json_type(tl) = 'OBJECT' THEN json_extract_string(tl, '$.fullVisitorId') = '7305519264418820035'
                                 ELSE regexp_matches(tl, '(^|[^0-9])7305519264418820035($|[^0-9])') END, false) AS theirs FROM t)
SELECT 'web_sessions' AS store, date AS part, count_if(coalesce(fullVisitorId = '7305519264418820035', false)) AS removed,
       count_if(coalesce(fullVisitorId <> '7305519264418820035', true)) AS kept
FROM web_sessions GROUP BY date
UNION ALL
SELECT 'session_lines', path, count_if(theirs), count_if(NOT theirs) FROM l GROUP BY path
