-- Sessions per Pacific local day, device category and is-mobile flag.
SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d') AS time, device.deviceCategory AS category, device.isMobile AS is_mobile, count(*) AS count FROM web_sessions GROUP BY 1, 2, 3
