-- Sessions per Pacific local key and browser.
SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] AS time, device.browser AS browser, count(*) AS count FROM web_sessions GROUP BY 1, 2
