-- Valid count messages with wall-clock begin text.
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
         AND TRY_CAST(n AS BIGINT) IS NOT NULL) SELECT "partition", "offset", begin, num FROM ok
