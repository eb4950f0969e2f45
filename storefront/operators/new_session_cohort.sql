-- New sessions in [2014-01-01, 2014-11-01).
SELECT user_id, website_session_id AS new_session_id, created_at AS new_session_created_at
FROM website_sessions
WHERE created_at < TIMESTAMP '2014-11-01 00:00:00' AND created_at >= TIMESTAMP '2014-01-01 00:00:00'
  AND is_repeat_session = 0
