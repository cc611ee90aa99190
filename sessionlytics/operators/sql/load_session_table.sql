-- Sessions per Pacific local start day over all export files, those of later files, and their hits.
WITH t AS (SELECT regexp_extract(path, '(^|/)ga_sessions_([0-9]{8})\.json$', 2) AS fday, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM session_lines),
v AS (SELECT fday, tl, TRY_CAST(json_extract_string(tl, '$.visitStartTime') AS BIGINT) AS vst FROM t
      WHERE fday <> '' AND json_valid(tl) AND json_type(tl) = 'OBJECT'
        AND (json_type(tl, '$.visitStartTime') IN ('UBIGINT', 'BIGINT')
             OR json_type(tl, '$.visitStartTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(tl, '$.visitStartTime'), '-?[0-9]+'))),
d AS (SELECT *, strftime(timezone('America/Los_Angeles', to_timestamp(vst)), '%Y%m%d') AS day FROM v WHERE vst IS NOT NULL)
SELECT day, count(*) AS sessions, count_if(fday > day) AS late, CAST(sum(coalesce(json_array_length(tl, '$.hits'), 0)) AS BIGINT) AS hits FROM d GROUP BY day
