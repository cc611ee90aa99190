-- Number of sessions.
SELECT count(*) AS sessions FROM web_sessions
