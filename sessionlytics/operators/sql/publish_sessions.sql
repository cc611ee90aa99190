-- One message per valid line of the files dated 2024-10-27 to 2024-11-09.
WITH t AS (SELECT path, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM session_lines),
c AS (SELECT *, CASE WHEN tl = '' THEN 'empty'
                     WHEN NOT json_valid(tl) OR json_type(tl) <> 'OBJECT' THEN 'malformed'
                     WHEN json_type(tl, '$.visitStartTime') IN ('UBIGINT', 'BIGINT') THEN NULL
                     WHEN json_type(tl, '$.visitStartTime') = 'VARCHAR'
                          AND regexp_full_match(json_extract_string(tl, '$.visitStartTime'), '-?[0-9]+') THEN NULL
                     ELSE 'no_start_time' END AS reason,
             TRY_CAST(json_extract_string(tl, '$.visitStartTime') AS BIGINT) AS vst,
             regexp_extract(path, '(^|/)ga_sessions_([0-9]{8})\.json$', 2) AS fday
      FROM t)
SELECT path, line_no, encode(line) AS value, to_timestamp(vst) AS timestamp
FROM c WHERE reason IS NULL AND fday <> '' AND fday BETWEEN '20241027' AND '20241109'
