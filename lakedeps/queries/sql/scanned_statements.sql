SELECT *, $refs AS refs, $written_name AS written_name
FROM (SELECT *, $tokens AS tokens FROM (SELECT DISTINCT * FROM statement_log))
