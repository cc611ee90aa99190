-- Sessions per Pacific local key and country.
SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS time, geoNetwork.country AS country, count(*) AS count FROM web_sessions GROUP BY 1, 2
