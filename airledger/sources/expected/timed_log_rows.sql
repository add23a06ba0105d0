-- The run log's rows that have a known status and a valid time.
SELECT *, try_strptime(logged_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS logged_time
FROM run_log
WHERE logged_time IS NOT NULL AND status IN ('start', 'success', 'fail')
