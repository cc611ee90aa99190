-- Minutes whose served count differs from the batch count of session messages.
WITH c AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM count_messages),
d AS (SELECT *, json_extract_string(s, '$.begin') AS b, json_extract_string(s, '$.num') AS n,
             json_type(s, '$.num') AS nt FROM c WHERE json_valid(s) AND json_type(s) = 'OBJECT'),
ok AS (SELECT "partition", "offset", "timestamp",
              regexp_extract(b, '^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || ' ' ||
              regexp_extract(b, '^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})', 2) AS begin,
              TRY_CAST(n AS BIGINT) AS num
       FROM d
       WHERE regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
         AND nt IN ('UBIGINT', 'BIGINT', 'VARCHAR') AND regexp_full_match(n, '-?[0-9]+')
         AND TRY_CAST(n AS BIGINT) IS NOT NULL), u AS (SELECT begin, max(num) AS num FROM ok GROUP BY begin),
served AS (SELECT coalesce(u.begin, t.begin) AS begin, CASE WHEN u.begin IS NOT NULL THEN u.num ELSE t.num END AS num
           FROM minute_counts t FULL OUTER JOIN u ON t.begin = u.begin), sm AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM session_messages),
sv AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' AND (
                    json_type(s, '$.visitStartTime') IN ('UBIGINT', 'BIGINT')
                    OR (json_type(s, '$.visitStartTime') = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(s, '$.visitStartTime'), '-?[0-9]+')))
                 THEN TRY_CAST(json_extract_string(s, '$.visitStartTime') AS BIGINT) END AS vst,
             json_extract_string(s, '$.fullVisitorId') AS visitorId
      FROM sm),
sok AS (SELECT * FROM sv WHERE vst IS NOT NULL),
b AS (SELECT strftime(timezone('America/Los_Angeles', to_timestamp(vst // 60 * 60)), '%Y-%m-%d %H:%M:%S') AS begin,
             count(*) AS num FROM sok GROUP BY 1)
SELECT coalesce(b.begin, served.begin) AS begin, b.num AS batch_num, served.num AS served_num
FROM b FULL OUTER JOIN served ON b.begin = served.begin
WHERE b.num IS DISTINCT FROM served.num
