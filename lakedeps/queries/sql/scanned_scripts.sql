SELECT *, $refs AS refs, $written_name AS written_name
FROM (SELECT *, $name AS name, $full_name AS full_name, $tokens AS tokens FROM scripts)
