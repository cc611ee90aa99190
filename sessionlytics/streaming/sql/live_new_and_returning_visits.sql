-- Valid session messages per window, by whether the stored sessions hold an earlier visit (one batch drops nothing).
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM session_messages),
v AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' AND (
                    json_type(s, '$.visitStartTime') IN ('UBIGINT', 'BIGINT')
                    OR (json_type(s, '$.visitStartTime') = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(s, '$.visitStartTime'), '-?[0-9]+')))
                 THEN TRY_CAST(json_extract_string(s, '$.visitStartTime') AS BIGINT) END AS vst,
             json_extract_string(s, '$.fullVisitorId') AS visitorId
      FROM m),
ok AS (SELECT * FROM v WHERE vst IS NOT NULL),
firsts AS (SELECT fullVisitorId, min(visitStartTime) AS first FROM web_sessions GROUP BY 1),
marked AS (SELECT vst, coalesce(first < vst, false) AS known FROM ok LEFT JOIN firsts ON fullVisitorId = visitorId)
SELECT to_timestamp(vst // 60 * 60) AS begin, count_if(NOT known) AS new_visits, count_if(known) AS returning_visits FROM marked GROUP BY 1
