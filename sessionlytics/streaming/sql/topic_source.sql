-- Every message of the session topic once; the stored broker time is UTC.
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value FROM session_messages
