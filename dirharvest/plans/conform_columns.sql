SELECT request_id AS id, endpoint, key, 'queue' AS origin FROM crawl_queue
