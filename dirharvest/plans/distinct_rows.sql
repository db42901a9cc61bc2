SELECT DISTINCT * FROM responses
