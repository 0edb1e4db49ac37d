-- Kind of each download from its status, content type and URL.
SELECT file_id, resource_id,
       CASE WHEN http_status NOT BETWEEN 200 AND 299 THEN 'error'
            WHEN contains(lower(coalesce(content_type, '')), 'text/html') THEN 'error'
            WHEN contains(lower(coalesce(content_type, '')), 'json') OR ends_with(url, '.json') THEN 'json'
            ELSE 'csv' END AS kind
FROM landed_files
