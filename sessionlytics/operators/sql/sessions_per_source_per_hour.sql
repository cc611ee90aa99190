-- Sessions per Pacific local hour and referral source label.
SELECT strftime(timezone('America/Los_Angeles', to_timestamp(visitStartTime)), '%Y%m%d%H%M%S')[1:10] AS time,
       CASE WHEN trafficSource.referralPath IS NULL OR trafficSource.referralPath = '/'
            THEN coalesce(trafficSource.source, 'None')
            ELSE coalesce(trafficSource.source, 'None') || trafficSource.referralPath END AS source,
       count(*) AS count
FROM web_sessions GROUP BY 1, 2
