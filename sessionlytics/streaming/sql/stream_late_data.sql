-- Messages that a ten-minute watermark over one-minute windows may drop.
WITH m AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM session_messages),
v AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' AND (
                    json_type(s, '$.visitStartTime') IN ('UBIGINT', 'BIGINT')
                    OR (json_type(s, '$.visitStartTime') = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(s, '$.visitStartTime'), '-?[0-9]+')))
                 THEN TRY_CAST(json_extract_string(s, '$.visitStartTime') AS BIGINT) END AS vst,
             json_extract_string(s, '$.fullVisitorId') AS visitorId
      FROM m),
ok AS (SELECT * FROM v WHERE vst IS NOT NULL)
SELECT "partition", "offset", to_timestamp(vst) AS ts,
       coalesce(max(vst) OVER (ORDER BY "timestamp", "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                >= (vst // 60 + 1) * 60 + 600, false) AS late
FROM ok
