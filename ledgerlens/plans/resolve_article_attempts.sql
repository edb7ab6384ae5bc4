SELECT * FROM ({{resolved_attempts}}) r
