-- Serving table after one run of the live job (all messages in one batch).
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM session_messages),
v AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' AND (
                    json_type(s, '$.visitStartTime') IN ('UBIGINT', 'BIGINT')
                    OR (json_type(s, '$.visitStartTime') = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(s, '$.visitStartTime'), '-?[0-9]+')))
                 THEN TRY_CAST(json_extract_string(s, '$.visitStartTime') AS BIGINT) END AS vst,
             json_extract_string(s, '$.fullVisitorId') AS visitorId
      FROM m),
ok AS (SELECT * FROM v WHERE vst IS NOT NULL),
w AS (SELECT strftime(timezone('America/Los_Angeles', to_timestamp(vst // 60 * 60)), '%Y-%m-%d %H:%M:%S') AS begin,
             vst // 60 AS win, count(*) AS n FROM ok GROUP BY 1, 2),
u AS (SELECT begin, max(n) AS num FROM w GROUP BY begin)
SELECT coalesce(u.begin, t.begin) AS begin, CASE WHEN u.begin IS NOT NULL THEN u.num ELSE t.num END AS num
FROM minute_counts t FULL OUTER JOIN u ON t.begin = u.begin
