-- Distinct valid session messages per one-minute window (one batch drops nothing).
WITH m AS (SELECT "partition", "offset", "timestamp", value, decode(value) AS s FROM session_messages),
v AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' AND (
                    json_type(s, '$.visitStartTime') IN ('UBIGINT', 'BIGINT')
                    OR (json_type(s, '$.visitStartTime') = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(s, '$.visitStartTime'), '-?[0-9]+')))
                 THEN TRY_CAST(json_extract_string(s, '$.visitStartTime') AS BIGINT) END AS vst,
             json_extract_string(s, '$.fullVisitorId') AS visitorId
      FROM m),
ok AS (SELECT * FROM v WHERE vst IS NOT NULL) SELECT to_timestamp(vst // 60 * 60) AS begin, count(DISTINCT value) AS num FROM ok GROUP BY 1
