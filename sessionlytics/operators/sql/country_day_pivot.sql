-- Country by Pacific local day matrix; empty cells are null.
WITH s AS (SELECT geoNetwork.country AS country, strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS day FROM web_sessions)
SELECT country
  , nullif(count(*) FILTER (WHERE day = '20241027'), 0) AS "20241027"
  , nullif(count(*) FILTER (WHERE day = '20241028'), 0) AS "20241028"
  , nullif(count(*) FILTER (WHERE day = '20241029'), 0) AS "20241029"
  , nullif(count(*) FILTER (WHERE day = '20241030'), 0) AS "20241030"
  , nullif(count(*) FILTER (WHERE day = '20241031'), 0) AS "20241031"
  , nullif(count(*) FILTER (WHERE day = '20241101'), 0) AS "20241101"
  , nullif(count(*) FILTER (WHERE day = '20241102'), 0) AS "20241102"
  , nullif(count(*) FILTER (WHERE day = '20241103'), 0) AS "20241103"
  , nullif(count(*) FILTER (WHERE day = '20241104'), 0) AS "20241104"
  , nullif(count(*) FILTER (WHERE day = '20241105'), 0) AS "20241105"
  , nullif(count(*) FILTER (WHERE day = '20241106'), 0) AS "20241106"
  , nullif(count(*) FILTER (WHERE day = '20241107'), 0) AS "20241107"
  , nullif(count(*) FILTER (WHERE day = '20241108'), 0) AS "20241108"
  , nullif(count(*) FILTER (WHERE day = '20241109'), 0) AS "20241109"
FROM s WHERE day BETWEEN '20241027' AND '20241109' GROUP BY country
