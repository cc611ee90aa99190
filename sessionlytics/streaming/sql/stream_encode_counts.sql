-- Per-minute counts of all valid messages as JSON changelog messages.
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM session_messages),
v AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' AND (
                    json_type(s, '$.visitStartTime') IN ('UBIGINT', 'BIGINT')
                    OR (json_type(s, '$.visitStartTime') = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(s, '$.visitStartTime'), '-?[0-9]+')))
                 THEN TRY_CAST(json_extract_string(s, '$.visitStartTime') AS BIGINT) END AS vst,
             json_extract_string(s, '$.fullVisitorId') AS visitorId
      FROM m),
ok AS (SELECT * FROM v WHERE vst IS NOT NULL)
SELECT '{"begin":"' || strftime(to_timestamp(vst // 60 * 60) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '.000Z","num":' || count(*) || '}' AS value
FROM ok GROUP BY vst // 60
