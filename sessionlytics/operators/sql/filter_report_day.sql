-- Sessions that started on Pacific local day 2024-11-03.
SELECT * FROM web_sessions WHERE strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:8] = '20241103'
