-- Visits and visitors per Pacific local hour, over files dated up to the day and over all files.
WITH t AS (SELECT regexp_extract(path, '(^|/)ga_sessions_([0-9]{8})\.json$', 2) AS fday, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM session_lines),
v AS (SELECT fday, coalesce('v' || json_extract_string(tl, '$.fullVisitorId'), '') AS visitor, TRY_CAST(json_extract_string(tl, '$.visitStartTime') AS BIGINT) AS vst FROM t
      WHERE fday <> '' AND json_valid(tl) AND json_type(tl) = 'OBJECT'
        AND (json_type(tl, '$.visitStartTime') IN ('UBIGINT', 'BIGINT')
             OR json_type(tl, '$.visitStartTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(tl, '$.visitStartTime'), '-?[0-9]+'))),
h AS (SELECT *, strftime(timezone('America/Los_Angeles', to_timestamp(vst)), '%Y%m%d%H') AS time FROM v WHERE vst IS NOT NULL)
SELECT time, count_if(fday <= time[:8]) AS first_visits, count(*) AS visits,
       count(DISTINCT visitor) FILTER (fday <= time[:8]) AS first_visitors, count(DISTINCT visitor) AS visitors
FROM h GROUP BY time
